WITH ${cleaned_logs}
SELECT time_bucket(INTERVAL 1 HOUR, timestamp, 'UTC') AS hour_start, action,
       count(*) AS requests,
       count(*) FILTER (is_error) AS errors,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       count(*) - count(status_code) AS unknown_status,
       errors / requests AS error_rate,
       count(DISTINCT user_id) FILTER (is_error) AS affected_users
FROM timed
GROUP BY hour_start, action
