WITH ${cleaned_logs},
requests AS (
    SELECT floor(epoch_us(timestamp) / 900e6) AS slot, user_id,
           status_code BETWEEN 500 AND 599 AS failed
    FROM timed
),
bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS incident
    FROM requests
    GROUP BY slot
    HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT to_timestamp(min(slot) * 900) AS incident_start,
       to_timestamp(max(slot) * 900 + 900) AS incident_end,
       count(*) AS requests,
       count(*) FILTER (failed) AS server_errors,
       count(DISTINCT user_id) FILTER (failed) AS affected_users
FROM requests JOIN bad USING (slot)
GROUP BY incident
