SELECT named.string_value AS product, sum(paid.int_value)::BIGINT AS revenue,
       count(*) AS purchases, paid.week
FROM params paid
JOIN params named USING (session_id)
WHERE paid.key = 'amount' AND named.key = 'product'
GROUP BY ALL
