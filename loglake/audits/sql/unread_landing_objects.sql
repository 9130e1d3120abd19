SELECT object_key,
       CASE WHEN object_key NOT LIKE 'raw/logs/%' THEN 'other_prefix'
            WHEN object_key NOT LIKE '%.csv' THEN 'other_extension'
            WHEN object_key LIKE 'raw/logs/%/%' THEN 'nested'
            WHEN regexp_matches(object_key, '^raw/logs/[_.]') THEN 'hidden' END AS reason,
       reason IN ('nested', 'hidden') AS archived_unread,
       strlen(content) AS size_bytes
FROM landing_objects
WHERE reason IS NOT NULL
