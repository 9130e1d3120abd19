WITH uses AS (
    SELECT lower(unnest([action, user_id])) AS word, unnest([1, -1]) AS vote FROM app_logs
),
actions AS (SELECT word FROM uses GROUP BY word HAVING sum(vote) > 0)
SELECT source_key, count(*) AS row_count, count(word) AS swapped_rows
FROM app_logs LEFT JOIN actions ON word = lower(user_id)
GROUP BY source_key
HAVING 2 * swapped_rows > row_count
