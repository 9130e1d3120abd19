WITH ${batch_input},
${csv_rows},
candidates AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[2], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                    THEN timezone('UTC', try_strptime(fields[2], '%d/%m/%Y %H:%M:%S'))
                WHEN regexp_full_match(fields[2], '\d{10}')
                    THEN to_timestamp(CAST(fields[2] AS BIGINT)) END AS new_time,
           [TRY_CAST(regexp_extract(field, '^ *([1-5]\d\d)(\.0+)? *$', 1) AS INTEGER)
            FOR field IN fields[5:] IF status_code IS NULL] AS codes,
           coalesce(codes[1], codes[-1]) AS new_status,
           CASE WHEN codes[1] IS NULL AND codes[-1] IS NOT NULL
                THEN regexp_extract(line, '^(?:(?:"[^"]*"|[^,]*),){3}(.*),[^,]*$', 1)
           END AS new_action
    FROM parsed
)
SELECT source_key, line AS raw_line, log_id,
       coalesce(new_time, timestamp) AS timestamp,
       user_id,
       coalesce(new_action, action) AS action,
       coalesce(new_status, status_code) AS status_code,
       concat_ws(',', if(new_time IS NULL, NULL, 'timestamp'),
                 if(new_action IS NULL, NULL, 'action'),
                 if(new_status IS NULL, NULL, 'status_code')) AS repairs
FROM candidates
WHERE repairs <> ''
