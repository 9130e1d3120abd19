WITH ${cleaned_logs},
paused AS (
    SELECT *,
           epoch_us(timestamp)
               - lag(epoch_us(timestamp)) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
    FROM timed
),
numbered AS (
    SELECT *,
           sum(if(pause > 1800000000, 1, 0)) OVER (PARTITION BY user_id ORDER BY timestamp)
               AS session_no
    FROM paused
)
SELECT user_id,
       min(timestamp) AS session_start,
       max(timestamp) AS session_end,
       count(*) AS requests,
       count(*) FILTER (is_error) AS errors,
       count(DISTINCT action) AS actions,
       last(is_error ORDER BY timestamp, is_error) AS ended_in_error
FROM numbered
GROUP BY user_id, session_no
