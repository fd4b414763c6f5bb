SELECT week_start, step, count(DISTINCT user_pseudo_id) AS total,
       count(*) FILTER (from_end = 1) AS dropped,
       round((total - dropped) / total * 100 * 100) / 100 AS conversion_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, week_start
                                 ORDER BY event_timestamp DESC, param_pos DESC, step DESC) AS from_end
    FROM dated_steps
    WHERE user_pseudo_id IS NOT NULL
)
GROUP BY week_start, step
