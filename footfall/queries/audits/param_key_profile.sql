SELECT event_name, key, count(*) AS param_count,
       count(*) FILTER (list_position([p.key FOR p IN event_params], key) = param_pos + 1)
           AS event_count,
       count(int_value) AS int_count, count(string_value) AS string_count,
       count(DISTINCT string_value) AS distinct_strings,
       min(int_value) AS min_int, max(int_value) AS max_int,
       max(length(string_value))::INTEGER AS max_length,
       min(event_timestamp) AS first_ms, max(event_timestamp) AS last_ms
FROM params
GROUP BY event_name, key
