WITH members AS (
    SELECT user_pseudo_id, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_pseudo_id, min(week_start) AS cohort_week FROM device_events GROUP BY ALL)
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_offset) / cohort_size
              AS value_per_device
FROM (
    SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
           count(DISTINCT user_pseudo_id) AS active_devices,
           active_devices / cohort_size AS retention,
           coalesce(sum(event_amount), 0)::BIGINT AS revenue
    FROM device_events JOIN members USING (user_pseudo_id)
    GROUP BY cohort_week, week_offset, cohort_size
)
