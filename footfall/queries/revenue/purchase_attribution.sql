WITH bought AS MATERIALIZED (
    SELECT row_number() OVER () AS id, user_pseudo_id, event_timestamp,
           coalesce(event_amount, 0) AS paid
    FROM device_events
    WHERE list_contains(event_steps, 'purchase')
),
touched AS (
    SELECT paid, t.string_value AS source, count(*) OVER (PARTITION BY id) AS touches,
           row_number() OVER (PARTITION BY id ORDER BY t.event_timestamp, param_pos, string_value)
               AS touch_no
    FROM bought b
    LEFT JOIN (SELECT * FROM params WHERE key = 'source' AND string_value IS NOT NULL) t
        ON t.user_pseudo_id = b.user_pseudo_id
       AND t.event_timestamp BETWEEN b.event_timestamp - 2592000000 AND b.event_timestamp
)
SELECT model, source, sum(credit) AS purchases, sum(credit * paid) AS revenue
FROM (
    SELECT 'linear' AS model, source, paid, 1 / touches AS credit FROM touched
    UNION ALL SELECT 'first', source, paid, 1 FROM touched WHERE touch_no = 1
    UNION ALL SELECT 'last', source, paid, 1 FROM touched WHERE touch_no = touches
)
GROUP BY ALL
