WITH segments AS (
    SELECT session_id,
           first(string_value ORDER BY event_timestamp, param_pos, string_value)
               FILTER (key = 'source') AS source,
           first(string_value ORDER BY event_timestamp, param_pos, string_value)
               FILTER (key = 'device_type') AS device_type
    FROM params
    WHERE event_timestamp IS NOT NULL AND string_value IS NOT NULL
    GROUP BY session_id
)
SELECT ['both', 'source', 'device_type', 'all'][grouping(source, device_type) + 1] AS rollup_level,
       source, device_type, count(*) AS sessions,
       count(list_position(steps, 'landing')) AS landing,
       count(list_position(steps, 'checkout')) AS checkout,
       count(list_position(steps, 'purchase')) AS purchase,
       purchase / sessions AS purchase_share
FROM whole_sessions LEFT JOIN segments USING (session_id)
GROUP BY CUBE (source, device_type)
HAVING sessions > 0
