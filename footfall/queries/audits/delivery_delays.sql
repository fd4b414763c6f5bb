WITH first_receipts AS (
    SELECT CASE WHEN event_timestamp BETWEEN 1577836800000 AND epoch_ms(min(received_at))
               THEN (epoch_ms(min(received_at)) - event_timestamp) // 86400000
           END AS delay_days
    FROM every_event
    GROUP BY event_timestamp, event_name, event_params, user_id, user_pseudo_id, session_id
    HAVING count(delivery_no) = count(*)
)
SELECT delay_days, count(*) AS event_count,
       CASE WHEN delay_days IS NOT NULL
           THEN sum(count(delay_days)) OVER (ORDER BY delay_days) / sum(count(delay_days)) OVER ()
       END AS received_share
FROM first_receipts
GROUP BY delay_days
