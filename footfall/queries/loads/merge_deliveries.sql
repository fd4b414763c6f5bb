WITH first_arrivals AS (
    SELECT min(delivery_no) AS delivery_no
    FROM every_event
    GROUP BY event_timestamp, event_name, event_params, user_id, user_pseudo_id, session_id
    HAVING count(delivery_no) = count(*)
),
counts AS (
    SELECT delivery_no, count(*) AS received,
           (SELECT count(*) FROM first_arrivals f WHERE f.delivery_no = d.delivery_no) AS inserted
    FROM event_deliveries d
    GROUP BY delivery_no
)
SELECT *, received - inserted AS skipped,
       ((SELECT count(*) FROM web_events) + sum(inserted) OVER (ORDER BY delivery_no))::BIGINT
           AS stored_rows
FROM counts
