WITH weeks AS (
    SELECT product, week_start, coalesce(sum(amount), 0)::BIGINT AS revenue
    FROM item_lines
    WHERE event_timestamp IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
)
SELECT product, w.week_start, w.revenue,
       (rank() OVER (PARTITION BY w.week_start ORDER BY w.revenue DESC))::INTEGER AS revenue_rank,
       sum(if(w.week_start - e.week_start = 7, e.revenue, 0))::BIGINT AS previous_revenue,
       sum(if(w.week_start - e.week_start <= 21, e.revenue, 0)) / 4 AS moving_average,
       sum(e.revenue)::BIGINT AS running_revenue
FROM weeks w JOIN weeks e USING (product)
WHERE e.week_start <= w.week_start
GROUP BY product, w.week_start, w.revenue
