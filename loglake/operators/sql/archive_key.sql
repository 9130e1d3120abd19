SELECT object_key, regexp_replace(object_key, 'raw/logs/', 'archive/logs/') AS archive_key
FROM (SELECT object_key FROM landing_listings UNION SELECT object_key FROM landing_objects)
