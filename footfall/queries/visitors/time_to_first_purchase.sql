WITH devices AS (
    SELECT min(event_timestamp) FILTER (list_contains(event_steps, 'purchase')) AS purchase_ms,
           (coalesce(purchase_ms, epoch_ms(TIMESTAMP '2025-01-16')) - min(event_timestamp))
               // 86400000 AS day_no
    FROM device_events
    WHERE event_date < DATE '2025-01-16'
    GROUP BY user_pseudo_id
)
SELECT *, product(1 - purchased / at_risk) OVER (ORDER BY day_no) AS still_waiting
FROM (
    SELECT day_no, (sum(count(*)) OVER (ORDER BY day_no DESC))::BIGINT AS at_risk,
           count(purchase_ms) AS purchased, count(*) - count(purchase_ms) AS censored
    FROM devices
    GROUP BY day_no
)
