SELECT log_id, timestamp, user_id, lower(action) AS action, status_code FROM app_logs
