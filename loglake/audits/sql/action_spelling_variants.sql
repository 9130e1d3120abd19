WITH spellings AS (
    SELECT action AS spelling, count(*) AS uses
    FROM app_logs
    WHERE user_id IS NOT NULL AND action IS NOT NULL
    GROUP BY action
),
actions AS (
    SELECT lower(spelling) AS action,
           CAST(sum(uses) AS BIGINT) AS row_count,
           count(*) AS spellings,
           first(spelling ORDER BY uses DESC, spelling) AS top_spelling,
           CAST(sum(if(spelling = lower(spelling), 0, uses)) AS BIGINT) AS changed_rows
    FROM spellings
    GROUP BY lower(spelling)
)
SELECT actions.*, plain.action AS padded_form_of
FROM actions
LEFT JOIN actions AS plain
    ON plain.action = trim(actions.action, ' ') AND plain.action <> actions.action
