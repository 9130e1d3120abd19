WITH ${batch_input},
${csv_lines},
headers AS (
    SELECT source_key, [lower(trim(replace(name, '"', ''), ' ')) FOR name IN fields] AS names
    FROM text_lines
    WHERE is_header
),
layouts AS (
    SELECT source_key,
           [list_position(names, name)
            FOR name IN ['log_id', 'timestamp', 'user_id', 'action', 'status_code']] AS places,
           list_count(places) = 0 AS headerless
    FROM headers
),
data_lines AS (
    SELECT text_lines.* REPLACE (
        CASE WHEN headerless THEN fields ELSE [fields[place] FOR place IN places] END AS fields
    )
    FROM text_lines JOIN layouts USING (source_key)
    WHERE headerless OR NOT is_header
),
${typed_fields}
SELECT log_id, timestamp, user_id, action, status_code, source_key FROM parsed
