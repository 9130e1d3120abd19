WITH ${ordered_polls},
earlier AS (
    SELECT landing_listings.* REPLACE (next_id AS poll_id)
    FROM landing_listings JOIN polls USING (poll_id)
    WHERE next_id IS NOT NULL
),
later AS (SELECT landing_listings.* FROM landing_listings JOIN polls USING (poll_id))
SELECT poll_id, object_key,
       CASE WHEN earlier.etag IS NULL THEN 'added'
            WHEN later.etag IS NULL THEN 'removed'
            WHEN earlier.etag <> later.etag OR earlier.size_bytes <> later.size_bytes
                THEN 'rewritten'
            WHEN earlier.last_modified <> later.last_modified THEN 'touched' END AS change_kind,
       earlier.size_bytes AS old_size,
       later.size_bytes AS new_size
FROM earlier FULL JOIN later USING (poll_id, object_key)
WHERE change_kind IS NOT NULL
