WITH parsed AS (
    SELECT *,
           try_cast(regexp_extract(event_timestamp, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS ms,
           try_cast(regexp_extract(session_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
    FROM raw_events
)
SELECT ms AS event_timestamp,
       event_name,
       [CASE WHEN p IS NOT NULL THEN {
            'key': p.key,
            'value': CASE WHEN p.value IS NOT NULL THEN {
                'int_value': try_cast(p.value.int_value AS INTEGER),
                'string_value': p.value.string_value
            } END
        } END FOR p IN event_params] AS event_params,
       user_id::VARCHAR AS user_id,
       user_pseudo_id,
       id AS session_id,
       CASE
           WHEN parsed.event_timestamp IS NOT NULL AND ms IS NULL THEN 'event_timestamp'
           WHEN parsed.session_id IS NOT NULL AND id IS NULL THEN 'session_id'
           WHEN list_bool_or([p.value.int_value NOT BETWEEN -2147483648 AND 2147483647
                              FOR p IN parsed.event_params]) THEN 'int_value'
       END AS reject_reason
FROM parsed
