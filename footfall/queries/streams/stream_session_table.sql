SELECT session_id, start_ms, end_ms, event_count, list_last(steps) AS last_step,
       list_position(steps, 'purchase') IS NOT NULL AS purchased, amount
FROM whole_sessions
