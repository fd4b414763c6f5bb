WITH activity AS (
    SELECT DISTINCT user_pseudo_id AS device, event_date AS day,
           min(event_date) OVER (PARTITION BY user_pseudo_id) AS first_day
    FROM device_events
)
SELECT event_date,
       count(DISTINCT device) FILTER (day = event_date) AS active_1d,
       count(DISTINCT device) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT device) AS active_28d,
       count(DISTINCT device) FILTER (first_day = event_date) AS new_devices
FROM (SELECT DISTINCT event_date FROM device_events)
JOIN activity ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
