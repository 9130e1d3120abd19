WITH ${cleaned_logs},
failures AS (
    SELECT user_id, action, timestamp AS failed_at, max(status_code) AS status_code
    FROM timed
    WHERE is_error AND action IS NOT NULL
    GROUP BY user_id, action, timestamp
),
recoveries AS (
    SELECT *, (
        SELECT min(timestamp) FROM timed AS success
        WHERE success.user_id = failures.user_id AND success.action = failures.action
          AND success.status_code < 400
          AND epoch_us(timestamp) - epoch_us(failed_at) BETWEEN 1 AND 3600000000
    ) AS recovered_at
    FROM failures
)
SELECT *, (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS recovery_seconds FROM recoveries
