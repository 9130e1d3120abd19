WITH ${cleaned_logs},
visits AS (
    SELECT DISTINCT user_id, event_day AS visit_day,
           min(event_day) OVER (PARTITION BY user_id) AS first_day
    FROM timed
)
SELECT event_day,
       count(*) FILTER (visit_day = event_day) AS daily_users,
       count(DISTINCT user_id) AS seven_day_users,
       count(*) FILTER (first_day = event_day) AS new_users
FROM (SELECT DISTINCT event_day FROM timed)
JOIN visits ON visit_day BETWEEN event_day - 6 AND event_day
GROUP BY event_day
