WITH ${cleaned_logs},
worst AS (
    SELECT user_id, action AS worst_action
    FROM cleaned
    WHERE is_error AND action IS NOT NULL
    GROUP BY user_id, action
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, action) = 1
)
SELECT user_id,
       count(*) AS requests,
       count(*) FILTER (is_error) AS errors,
       errors / requests AS error_rate,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       count(DISTINCT event_day) AS active_days,
       count(DISTINCT action) AS actions,
       worst_action
FROM cleaned LEFT JOIN worst USING (user_id)
GROUP BY user_id, worst_action
