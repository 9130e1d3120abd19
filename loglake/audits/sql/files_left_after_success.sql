WITH ${ordered_polls}
SELECT object_key,
       count(*) AS times_left,
       min(polled_at) AS first_left_at,
       max(polled_at) AS last_left_at,
       CAST(sum(size_bytes) AS BIGINT) AS bytes_reread
FROM landing_listings AS seen JOIN polls USING (poll_id)
WHERE exit_code = 0
  AND object_key LIKE 'raw/logs/%.csv'
  AND EXISTS (
      SELECT 1 FROM landing_listings AS again
      WHERE again.poll_id = next_id AND again.object_key = seen.object_key
        AND again.etag = seen.etag AND again.last_modified = seen.last_modified
  )
GROUP BY object_key
