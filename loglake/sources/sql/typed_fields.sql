parsed AS (
    SELECT fields[1] AS log_id,
           CASE
               WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
                   THEN timezone('UTC', TRY_CAST(fields[2] AS TIMESTAMP))
               WHEN regexp_full_match(
                   fields[2], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
               ) THEN TRY_CAST(fields[2] AS TIMESTAMPTZ)
           END AS timestamp,
           fields[3] AS user_id,
           fields[4] AS action,
           CASE WHEN regexp_full_match(fields[5], '[+-]?\d+') THEN TRY_CAST(fields[5] AS INTEGER)
           END AS status_code,
           source_key, landed_at, line_no, line, fields
    FROM data_lines
),
parsed_clean AS (
    SELECT log_id, timestamp, user_id, lower(action) AS action, status_code,
           coalesce(status_code >= 400, false) AS is_error, source_key, landed_at
    FROM parsed
    WHERE user_id IS NOT NULL
)
