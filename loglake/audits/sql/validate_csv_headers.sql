WITH files AS (SELECT * FROM landing_objects WHERE object_key LIKE 'raw/logs/%.csv'),
${csv_lines},
headers AS (
    SELECT object_key,
           coalesce([lower(trim(replace(name, '"', ''), ' '))
                     FOR name IN string_split(line, ',')], []) AS names,
           ['log_id', 'timestamp', 'user_id', 'action', 'status_code'] AS expected
    FROM files LEFT JOIN text_lines ON source_key = object_key AND is_header
),
compared AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(names, name)] AS missing FROM headers
)
SELECT object_key,
       CASE WHEN len(names) = 0 THEN 'empty'
            WHEN names = expected THEN 'ok'
            WHEN len(names) = 5 AND len(missing) = 0 THEN 'reordered'
            WHEN len(missing) = 5 THEN 'no_header'
            ELSE 'changed' END AS verdict,
       CAST(len(names) AS INTEGER) AS column_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM compared
