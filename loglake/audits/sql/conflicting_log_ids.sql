SELECT log_id,
       count(*) AS row_count,
       count(DISTINCT source_key) AS files,
       count(DISTINCT row(timestamp, user_id, lower(action), status_code)) AS versions,
       CASE WHEN versions = 1 THEN 'repeat'
            WHEN count(DISTINCT row(timestamp, user_id, lower(action))) = 1 THEN 'status_changed'
            ELSE 'id_clash' END AS kind,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM app_logs
WHERE log_id IS NOT NULL
GROUP BY log_id
HAVING count(*) > 1
