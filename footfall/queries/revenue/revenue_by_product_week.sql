SELECT product, week, count(product) AS purchases, sum(amount)::BIGINT AS revenue
FROM session_rows
GROUP BY ALL
HAVING purchases > 0
