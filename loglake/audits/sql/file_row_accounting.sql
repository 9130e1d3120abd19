WITH ${batch_input},
${csv_rows}
SELECT object_key,
       count(line) AS rows_read,
       count(line) - count(user_id) AS rows_dropped,
       count(user_id) AS rows_kept,
       count(user_id) FILTER (status_code >= 400) AS error_rows,
       count(user_id) FILTER (log_id IS NULL) AS null_log_ids,
       count(user_id) FILTER (timestamp IS NULL) AS null_timestamps,
       count(user_id) FILTER (status_code IS NULL) AS null_statuses
FROM files LEFT JOIN parsed ON source_key = object_key
GROUP BY object_key
