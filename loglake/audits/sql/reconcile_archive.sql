WITH files AS (SELECT * FROM archive_objects WHERE object_key LIKE 'archive/logs/%.csv'),
${csv_rows},
expected AS (
    SELECT source_key AS file, log_id, timestamp, user_id, action, status_code FROM parsed
),
loaded AS (
    SELECT object_key AS file, log_id, timestamp, user_id, action, status_code
    FROM files JOIN app_logs ON source_key = 'raw/logs/' || object_key[14:]
),
missing AS (SELECT * FROM expected EXCEPT ALL SELECT * FROM loaded),
surplus AS (SELECT * FROM loaded EXCEPT ALL SELECT * FROM expected),
counted AS (
    SELECT object_key,
           (SELECT count(*) FROM expected WHERE file = object_key) AS file_rows,
           (SELECT count(*) FROM loaded WHERE file = object_key) AS loaded_rows,
           (SELECT count(*) FROM missing WHERE file = object_key) AS missing_rows,
           (SELECT count(*) FROM surplus WHERE file = object_key) AS surplus_rows
    FROM files
)
SELECT *,
       CASE WHEN missing_rows = 0 AND surplus_rows = 0 THEN 'ok'
            WHEN loaded_rows = 0 THEN 'unread'
            WHEN surplus_rows = 0 THEN 'partial'
            WHEN missing_rows = 0 THEN 'surplus'
            ELSE 'different' END AS verdict
FROM counted
