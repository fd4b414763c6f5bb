SELECT week_start, outcome, count(*) AS event_count, sum(event_amount)::BIGINT AS amount
FROM (
    SELECT *, CASE
        WHEN event_timestamp IS NULL OR session_id IS NULL OR user_pseudo_id IS NULL
             OR coalesce(len(event_params), 0) = 0 THEN 'incomplete'
        WHEN list_bool_or([(p.key = 'amount' AND p.value.int_value IS NULL)
                           OR (p.key IN ('step', 'product', 'currency')
                               AND p.value.string_value IS NULL)
                           FOR p IN event_params]) THEN 'wrong_type'
        WHEN list_bool_or([p.key = 'amount' AND p.value.int_value < 0 FOR p IN event_params])
            THEN 'negative_amount'
        WHEN list_contains(event_steps, 'purchase')
             AND NOT list_contains([p.key FOR p IN event_params], 'product') THEN 'no_product'
        WHEN row_number() OVER (PARTITION BY event_timestamp, event_name, event_params, user_id,
                                             user_pseudo_id, session_id) > 1 THEN 'repeat'
        ELSE 'clean'
    END AS outcome
    FROM exported
)
GROUP BY ALL
