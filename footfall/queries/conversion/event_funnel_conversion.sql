SELECT count(*) AS total, count(*) FILTER (list_last(steps) = step) AS dropped,
       round((total - dropped) / total * 100 * 100) / 100 AS conversion_rate, step, week
FROM (SELECT *, unnest(list_distinct(steps)) AS step FROM step_paths)
GROUP BY step, week
