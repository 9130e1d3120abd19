cleaned AS (
    SELECT log_id, timestamp, user_id, lower(action) AS action, status_code,
           coalesce(status_code >= 400, false) AS is_error, source_key, landed_at,
           CAST(timezone('UTC', timestamp) AS DATE) AS event_day
    FROM app_logs
    WHERE user_id IS NOT NULL
),
timed AS (SELECT * FROM cleaned WHERE timestamp IS NOT NULL)
