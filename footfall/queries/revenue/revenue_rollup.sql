SELECT month_start, currency,
       CASE grouping(category, product) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END
           AS rollup_level,
       category, product, count(*) AS line_count, sum(amount)::BIGINT AS revenue,
       count(DISTINCT user_pseudo_id) AS buyers
FROM item_lines LEFT JOIN product_catalog USING (product)
WHERE event_timestamp IS NOT NULL
GROUP BY month_start, currency, ROLLUP (category, product)
