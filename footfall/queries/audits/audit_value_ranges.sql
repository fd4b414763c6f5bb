SELECT 'bad_time' AS rule_name, session_id, event_timestamp, event_timestamp::VARCHAR AS bad_value
FROM exported WHERE year NOT BETWEEN 2020 AND 2029
UNION ALL
SELECT 'negative_amount', session_id, event_timestamp, int_value::VARCHAR
FROM params WHERE key = 'amount' AND int_value < 0
UNION ALL
SELECT 'bad_currency', session_id, event_timestamp, string_value
FROM params WHERE key = 'currency' AND NOT regexp_full_match(string_value, '[A-Z]{3}')
UNION ALL
SELECT 'unknown_step', session_id, event_timestamp, string_value
FROM params ANTI JOIN funnel_steps ON string_value = step
WHERE key = 'step' AND string_value IS NOT NULL
UNION ALL
SELECT 'unknown_product', session_id, event_timestamp, string_value
FROM params ANTI JOIN product_catalog ON string_value = product
WHERE key = 'product' AND string_value IS NOT NULL
