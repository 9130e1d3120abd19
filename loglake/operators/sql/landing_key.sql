WITH names AS (SELECT source_path, string_split(source_path, '/')[-1] AS name FROM source_files),
parts AS (SELECT *, regexp_extract(ltrim(name, '.'), '\.[^.]*$') AS ending FROM names),
planned AS (
    SELECT source_path,
           'raw/logs/' || left(name, length(name) - length(ending)) || '_20240201_030405' || ending
               AS target_key
    FROM parts
)
SELECT *, count(*) OVER (PARTITION BY target_key) AS files_with_key FROM planned
