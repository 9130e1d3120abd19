SELECT log_id, timestamp, user_id, action, status_code FROM app_logs WHERE user_id IS NOT NULL
