SELECT event_date, category, currency, count(*) AS line_count, sum(amount)::BIGINT AS revenue
FROM item_lines LEFT JOIN product_catalog USING (product)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
