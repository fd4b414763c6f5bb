SELECT user_pseudo_id, start_ms, end_ms, event_count FROM visits
