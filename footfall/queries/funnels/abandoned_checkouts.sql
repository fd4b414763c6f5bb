WITH marks AS (
    SELECT * FROM dated_steps WHERE session_id IS NOT NULL AND user_pseudo_id IS NOT NULL
),
abandoned AS (
    SELECT session_id, user_pseudo_id, max(event_timestamp) FILTER (step = 'checkout') AS checkout_ms
    FROM marks
    GROUP BY session_id, user_pseudo_id
    HAVING checkout_ms IS NOT NULL
       AND coalesce(max(event_timestamp) FILTER (step = 'purchase') < checkout_ms, true)
)
SELECT a.*, p.event_timestamp AS recovered_ms, p.session_id AS recovered_session_id
FROM abandoned a
LEFT JOIN (SELECT * FROM marks WHERE step = 'purchase') p
    ON p.user_pseudo_id = a.user_pseudo_id
   AND p.event_timestamp > checkout_ms AND p.event_timestamp <= checkout_ms + 604800000
QUALIFY row_number() OVER (PARTITION BY a.session_id, a.user_pseudo_id
                           ORDER BY p.event_timestamp, p.session_id) = 1
