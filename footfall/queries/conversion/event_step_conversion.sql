SELECT *, (total - dropped) / nullif(total, 0) * 100 AS conversion_rate, 'landing' AS step
FROM (
    SELECT week, count(list_position(steps, 'landing')) AS total,
           count(*) FILTER (list_last(steps) = 'landing') AS dropped
    FROM step_paths
    GROUP BY ALL
)
