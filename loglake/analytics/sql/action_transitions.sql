WITH ${cleaned_logs},
requests AS (
    SELECT DISTINCT user_id, timestamp, log_id, action, is_error FROM timed WHERE action IS NOT NULL
),
pairs AS (
    SELECT action AS from_action, is_error AS from_error, lead(action) OVER in_order AS to_action,
           epoch_us(lead(timestamp) OVER in_order) - epoch_us(timestamp) AS pause
    FROM requests
    WINDOW in_order AS (
        PARTITION BY user_id ORDER BY timestamp, log_id NULLS FIRST, action, is_error
    )
)
SELECT from_action, from_error, to_action,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_action, from_error) AS share
FROM pairs
WHERE pause <= 1800000000
GROUP BY from_action, from_error, to_action
