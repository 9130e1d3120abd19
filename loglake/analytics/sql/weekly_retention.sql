WITH ${cleaned_logs},
visits AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_day) AS DATE) AS monday FROM timed
),
members AS (
    SELECT user_id, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM visits
    GROUP BY user_id
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM visits JOIN members USING (user_id)
GROUP BY cohort_week, week_offset, cohort_users
