SELECT week_start, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       null_count + empty_count = 0 OR column_name = 'user_id' AS passed
FROM (
    SELECT week_start,
           unnest(['event_timestamp', 'event_name', 'event_params',
                   'user_id', 'user_pseudo_id', 'session_id']) AS column_name,
           unnest([event_timestamp::VARCHAR, event_name, repeat('.', len(event_params)),
                   user_id, user_pseudo_id, session_id::VARCHAR]) AS text
    FROM exported
)
GROUP BY week_start, column_name
