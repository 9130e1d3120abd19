WITH ${cleaned_logs}
SELECT ['action_status', 'action', 'status', 'total'][grouping(action, status_code) + 1]
           AS breakdown,
       action, status_code,
       count(*) AS requests,
       count(*) FILTER (is_error) AS errors,
       count(DISTINCT user_id) AS users,
       count(*) / (SELECT count(*) FROM cleaned) AS request_share
FROM cleaned
GROUP BY CUBE (action, status_code)
HAVING count(*) > 0
