SELECT *, count(*) FILTER (reached) OVER same_week AS total,
       count(*) FILTER (ended_there) OVER same_week AS dropped
FROM (
    SELECT session_id, year, week, list_position(steps, 'sign-up') IS NOT NULL AS reached,
           list_last(steps) IS NOT DISTINCT FROM 'sign-up' AS ended_there
    FROM session_rows
)
WINDOW same_week AS (PARTITION BY year, week)
QUALIFY bool_or(reached) OVER same_week
