WITH cells AS (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_day,
           unnest(['log_id', 'timestamp', 'user_id', 'action', 'status_code']) AS column_name,
           unnest([log_id, CAST(timestamp AS TEXT), user_id, action, CAST(status_code AS TEXT)])
               AS cell
    FROM app_logs
)
SELECT landed_day, column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       null_count / row_count AS null_share,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (lower(trim(cell, ' ')) IN ('', 'null')) AS placeholder_count
FROM cells
GROUP BY landed_day, column_name
