WITH RECURSIVE links AS (
    SELECT DISTINCT one.source_key AS here, other.source_key AS there
    FROM app_logs AS one JOIN app_logs AS other USING (log_id, timestamp)
),
reached (source_key, other_key) AS (
    SELECT source_key, source_key FROM app_logs
    UNION
    SELECT source_key, there FROM reached JOIN links ON here = other_key
),
files AS (
    SELECT *
    FROM (SELECT source_key, min(other_key) AS group_key FROM reached GROUP BY source_key)
    JOIN (SELECT source_key, count(*) AS row_count FROM app_logs GROUP BY source_key)
        USING (source_key)
)
SELECT source_key, group_key,
       count(*) OVER (PARTITION BY group_key) AS group_files,
       CAST(sum(row_count) OVER (PARTITION BY group_key) AS BIGINT) AS group_rows
FROM files
