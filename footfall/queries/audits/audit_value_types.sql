SELECT key, count(expected) AS param_count,
       count(*) FILTER (expected AND NOT other) AS right_slot,
       count(*) FILTER (other AND NOT expected) AS wrong_slot,
       count(*) FILTER (expected AND other) AS both_slots,
       count(*) FILTER (NOT expected AND NOT other) AS no_value,
       count(*) FILTER (key = 'amount' AND NOT expected
                        AND regexp_full_match(string_value, '-?[0-9]{1,9}')) AS recoverable
FROM (SELECT unnest(['step', 'product', 'amount', 'currency']) AS key)
LEFT JOIN (
    SELECT key, string_value,
           if(key = 'amount', int_value IS NOT NULL, string_value IS NOT NULL) AS expected,
           if(key = 'amount', string_value IS NOT NULL, int_value IS NOT NULL) AS other
    FROM params
) USING (key)
GROUP BY key
