WITH ${cleaned_logs}
SELECT log_id, timestamp, user_id, action, status_code, is_error, landed_at,
       CASE WHEN log_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY log_id) END AS copies
FROM cleaned
QUALIFY log_id IS NULL OR row_number() OVER (
    PARTITION BY log_id
    ORDER BY landed_at DESC, timestamp DESC NULLS LAST, status_code DESC NULLS LAST,
             user_id DESC, action DESC NULLS LAST
) = 1
