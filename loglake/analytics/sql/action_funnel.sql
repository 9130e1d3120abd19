WITH ${cleaned_logs},
successes AS (SELECT event_day, user_id, action, timestamp FROM timed WHERE NOT is_error),
logins AS (SELECT * FROM successes WHERE action = 'login'),
carts AS (
    SELECT * FROM successes AS this
    SEMI JOIN logins AS earlier ON earlier.event_day = this.event_day
        AND earlier.user_id = this.user_id AND earlier.timestamp < this.timestamp
    WHERE action = 'add_to_cart'
),
purchases AS (
    SELECT * FROM successes AS this
    SEMI JOIN carts AS earlier ON earlier.event_day = this.event_day
        AND earlier.user_id = this.user_id AND earlier.timestamp < this.timestamp
    WHERE action = 'buy'
),
stages AS (
    SELECT event_day, unnest([1, 2, 3]) AS stage_no,
           unnest(['login', 'add_to_cart', 'buy']) AS action
    FROM (SELECT DISTINCT event_day FROM logins)
)
SELECT event_day, stage_no, action,
       count(DISTINCT user_id) AS users,
       users / max(users) OVER (PARTITION BY event_day) AS conversion
FROM stages
LEFT JOIN (FROM logins UNION ALL FROM carts UNION ALL FROM purchases) USING (event_day, action)
GROUP BY event_day, stage_no, action
