SELECT event_timestamp, event_name, user_id, user_pseudo_id, session_id,
       [p.value.string_value FOR p IN event_params IF p.key = 'step'][1] AS step,
       [p.value.string_value FOR p IN event_params IF p.key = 'product'][1] AS product,
       [p.value.string_value FOR p IN event_params IF p.key = 'currency'][1] AS currency,
       [p.value.string_value FOR p IN event_params IF p.key = 'source'][1] AS source,
       [p.value.string_value FOR p IN event_params IF p.key = 'device_type'][1] AS device_type,
       [p.value.string_value FOR p IN event_params IF p.key = 'page'][1] AS page,
       [p.value.int_value FOR p IN event_params IF p.key = 'amount'][1] AS amount,
       [p.value.int_value FOR p IN event_params IF p.key = 'engagement_ms'][1] AS engagement_ms,
       coalesce(len(event_params), 0)::INTEGER AS param_count
FROM web_events
