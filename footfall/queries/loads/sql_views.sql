SELECT 'events' AS relation_name, count(*) AS row_count, count(DISTINCT session_id) AS session_ids,
       count(*) - count(session_id) AS null_session_rows
FROM web_events
UNION ALL
SELECT 'events_unnested', count(*), count(DISTINCT session_id), count(*) - count(session_id)
FROM params
UNION ALL
SELECT 'sessions', count(*), count(DISTINCT session_id), count(*) - count(session_id)
FROM session_rows
