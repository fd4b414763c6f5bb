SELECT *, CASE WHEN old_total = 0 THEN 'insert' WHEN new_total = 0 THEN 'delete' ELSE 'update' END
              AS change_type
FROM (
    SELECT year, week, step,
           coalesce(max(total) FILTER (NOT with_deliveries), 0) AS old_total,
           coalesce(max(dropped) FILTER (NOT with_deliveries), 0) AS old_dropped,
           coalesce(max(total) FILTER (with_deliveries), 0) AS new_total,
           coalesce(max(dropped) FILTER (with_deliveries), 0) AS new_dropped
    FROM every_step_count
    GROUP BY ALL
)
WHERE old_total != new_total OR old_dropped != new_dropped
