SELECT week_start, product, count(*) AS line_count, count(*) - count(usd) AS unconverted,
       sum(usd)::DECIMAL(38, 6) AS revenue_usd
FROM (
    SELECT *, amount::DECIMAL(20, 0) * CASE WHEN currency = 'USD' THEN 1 ELSE (
        SELECT usd_rate
        FROM currency_rates r
        WHERE r.currency = l.currency AND usd_rate IS NOT NULL
          AND rate_date BETWEEN l.event_date - 7 AND l.event_date
        ORDER BY rate_date DESC, published_at DESC, usd_rate DESC
        LIMIT 1
    ) END AS usd
    FROM item_lines l
    WHERE event_timestamp IS NOT NULL
)
GROUP BY ALL
