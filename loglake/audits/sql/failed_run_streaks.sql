WITH runs AS (
    SELECT *,
           count(*) FILTER (exit_code = 0) OVER (ORDER BY polled_at, poll_id) AS streak,
           min(polled_at) FILTER (exit_code = 0) OVER (ORDER BY polled_at DESC, poll_id DESC)
               AS recovered_at
    FROM poll_runs
),
backlog AS (
    SELECT poll_id, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
    FROM landing_listings
    WHERE object_key LIKE 'raw/logs/%.csv'
    GROUP BY poll_id
)
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
       min(polled_at) AS first_failed_at,
       recovered_at,
       count(*) AS failed_runs,
       count(*) - count(exit_code) AS killed_runs,
       coalesce(max(files), 0) AS peak_files,
       coalesce(max(bytes), 0) AS peak_bytes
FROM runs LEFT JOIN backlog USING (poll_id)
WHERE exit_code IS DISTINCT FROM 0
GROUP BY streak, recovered_at
