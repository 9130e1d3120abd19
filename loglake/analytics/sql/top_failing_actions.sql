WITH ${cleaned_logs},
codes AS (
    SELECT event_day, action, status_code, is_error, count(*) AS uses
    FROM timed
    WHERE action IS NOT NULL
    GROUP BY ALL
),
actions AS (
    SELECT event_day, action,
           CAST(sum(uses) FILTER (is_error) AS BIGINT) AS errors,
           CAST(sum(uses) AS BIGINT) AS requests,
           first(status_code ORDER BY uses DESC, status_code) FILTER (is_error) AS top_status
    FROM codes
    GROUP BY event_day, action
)
SELECT event_day,
       CAST(row_number() OVER (PARTITION BY event_day ORDER BY errors DESC, action) AS INTEGER)
           AS position,
       action, errors, requests, top_status,
       errors / sum(errors) OVER (PARTITION BY event_day) AS share_of_errors
FROM actions
WHERE errors > 0
QUALIFY position <= 5
