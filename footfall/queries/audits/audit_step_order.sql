WITH ranks AS (SELECT step, min(step_no) AS rank FROM funnel_steps WHERE funnel = 'main' GROUP BY ALL)
SELECT session_id, from_step, step AS to_step, count(*) AS moves,
       min(event_timestamp) AS first_move_ms
FROM (
    SELECT *, lag(step) OVER in_order AS from_step
    FROM hits JOIN ranks USING (step)
    WINDOW in_order AS (PARTITION BY session_id ORDER BY hit_no)
    QUALIFY rank < lag(rank) OVER in_order
)
GROUP BY ALL
