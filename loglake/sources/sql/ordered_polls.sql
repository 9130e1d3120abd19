polls AS (
    SELECT *, lead(poll_id) OVER (ORDER BY polled_at, poll_id) AS next_id FROM poll_runs
)
