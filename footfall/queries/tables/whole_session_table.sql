SELECT session_id, start_ms, end_ms, isoyear(epoch_ms(start_ms)) AS iso_year,
       week(epoch_ms(start_ms)) AS iso_week, event_count, coalesce(len(steps), 0) AS step_count,
       steps[1] AS first_step, list_last(steps) AS last_step, coalesce(products, []) AS products,
       amount
FROM whole_sessions
LEFT JOIN (
    SELECT session_id, list_sort(list_distinct(list(string_value))) AS products
    FROM params
    WHERE key = 'product' AND event_timestamp IS NOT NULL
    GROUP BY ALL
) USING (session_id)
