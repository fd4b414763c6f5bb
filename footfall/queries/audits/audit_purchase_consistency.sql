WITH facts AS (
    SELECT session_id, year, week,
           count(*) FILTER (key = 'step' AND string_value = 'purchase') > 0 AS purchase,
           count(string_value) FILTER (key = 'product') > 0 AS product,
           count(int_value) FILTER (key = 'amount') > 0 AS amount,
           count(DISTINCT string_value) FILTER (key = 'currency') AS currencies
    FROM every_kept_param
    WHERE NOT with_deliveries
    GROUP BY session_id, year, week
)
SELECT *
FROM (
    SELECT session_id,
           unnest([CASE WHEN purchase AND NOT product THEN 'purchase_without_product' END,
                   CASE WHEN product AND NOT purchase THEN 'product_without_purchase' END,
                   CASE WHEN product AND NOT amount THEN 'product_without_amount' END,
                   CASE WHEN amount AND currencies = 0 THEN 'amount_without_currency' END,
                   CASE WHEN currencies > 1 THEN 'mixed_currency' END]) AS finding,
           year, week
    FROM facts
)
WHERE finding IS NOT NULL
