WITH all_moves AS (
    SELECT step AS from_step, lead(step) OVER in_order AS to_step,
           lead(event_timestamp) OVER in_order - event_timestamp AS gap_ms
    FROM hits
    WINDOW in_order AS (PARTITION BY session_id ORDER BY hit_no)
    UNION ALL
    SELECT NULL, step, NULL FROM hits WHERE hit_no = 1
)
SELECT from_step, to_step, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS move_share,
       median(gap_ms) AS median_gap_ms
FROM all_moves
GROUP BY from_step, to_step
