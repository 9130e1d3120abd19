WITH objects AS (
    SELECT 'landing' AS zone, * FROM landing_objects
    UNION ALL
    SELECT 'archive' AS zone, * FROM archive_objects
)
SELECT zone, object_key, sha256(content) AS sha256, strlen(content) AS size_bytes,
       count(*) OVER (PARTITION BY content) AS copies,
       first_value(object_key) OVER by_age AS original_key,
       row_number() OVER by_age = 1 AS is_original
FROM objects
WHERE content <> ''
WINDOW by_age AS (PARTITION BY content ORDER BY last_modified, object_key, zone)
QUALIFY copies > 1
