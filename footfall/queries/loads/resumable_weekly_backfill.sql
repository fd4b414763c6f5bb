SELECT year, week, count(*) AS sessions, count(product) AS product_sessions,
       sum(amount)::BIGINT AS amount
FROM session_rows
GROUP BY ALL
