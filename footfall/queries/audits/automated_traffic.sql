SELECT user_pseudo_id, event_date, max(burst) AS peak_burst, count(*) AS event_count,
       count(DISTINCT session_id) AS session_ids
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                             RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS burst
    FROM device_events
)
GROUP BY ALL
HAVING peak_burst >= 30
