files AS (
    SELECT * FROM landing_objects WHERE regexp_full_match(object_key, 'raw/logs/[^_./][^/]*\.csv')
)
