WITH ${cleaned_logs}
SELECT CAST(row_number() OVER (
           ORDER BY timestamp NULLS LAST, log_id NULLS LAST, user_id, action NULLS LAST,
                    status_code NULLS LAST
       ) AS INTEGER) AS position,
       log_id, timestamp, user_id, action, status_code, is_error
FROM cleaned
QUALIFY position <= 20
