all_lines AS (
    SELECT object_key AS source_key, last_modified AS landed_at,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *,
               regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\n|\r')
                   AS lines
        FROM files
    )
),
text_lines AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY source_key) AS is_header,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM all_lines
    WHERE regexp_matches(line, '[^\x00-\x20]')
)
