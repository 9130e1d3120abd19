SELECT log_id, timestamp, user_id, action, status_code,
       coalesce(status_code >= 400, false) AS is_error
FROM app_logs
