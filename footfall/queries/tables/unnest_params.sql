SELECT event_timestamp, event_name, key, int_value, string_value,
       user_id, user_pseudo_id, session_id, param_pos
FROM params
