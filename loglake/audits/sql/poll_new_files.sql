WITH seen AS (SELECT *, object_key LIKE 'raw/logs/%.csv' AS is_work FROM landing_listings)
SELECT poll_id, polled_at,
       count(*) FILTER (is_work) > 0 AS has_work,
       count(*) FILTER (is_work) AS csv_files,
       CAST(coalesce(sum(size_bytes) FILTER (is_work), 0) AS BIGINT) AS csv_bytes,
       count(*) FILTER (NOT is_work) AS other_objects,
       CAST(floor((epoch_us(polled_at) - epoch_us(min(last_modified) FILTER (is_work))) / 1e6)
            AS BIGINT) AS longest_wait_seconds
FROM poll_runs LEFT JOIN seen USING (poll_id)
GROUP BY poll_id, polled_at
