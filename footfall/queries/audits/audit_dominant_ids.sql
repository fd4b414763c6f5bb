SELECT id_column, id, min(event_timestamp) AS first_ms, max(event_timestamp) AS last_ms,
       count(*) AS event_count, count(*) / (SELECT count(*) FROM web_events) AS event_share
FROM (
    SELECT event_timestamp,
           unnest(['session_id', 'user_pseudo_id', 'user_id']) AS id_column,
           unnest([session_id::VARCHAR, user_pseudo_id, user_id]) AS id
    FROM web_events
)
WHERE id IS NOT NULL
GROUP BY id_column, id
HAVING 1000 * count(*) >= (SELECT count(*) FROM web_events)
