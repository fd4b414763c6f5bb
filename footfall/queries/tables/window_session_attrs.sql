WITH slices AS (
    SELECT session_id, year, week,
           list(string_value ORDER BY event_timestamp, param_pos, string_value NULLS FIRST)
               FILTER (key = 'step') AS steps,
           count(*) FILTER (key = 'product') AS products,
           (sum(int_value) FILTER (key = 'amount'))::BIGINT AS amount
    FROM params
    GROUP BY session_id, year, week
)
SELECT e.session_id, event_timestamp, event_name, e.year, e.week,
       coalesce(len(steps), 0) AS step_count, list_last(steps) AS last_step,
       coalesce(products, 0) AS product_count, amount
FROM exported e
LEFT JOIN slices s ON e.session_id IS NOT DISTINCT FROM s.session_id
                  AND e.year IS NOT DISTINCT FROM s.year
                  AND e.week IS NOT DISTINCT FROM s.week
