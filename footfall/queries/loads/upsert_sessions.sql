SELECT s.* EXCLUDE (with_deliveries), last_delivery_no
FROM every_session s
JOIN (SELECT session_id, max(delivery_no) AS last_delivery_no FROM every_param GROUP BY ALL) d
    ON s.session_id IS NOT DISTINCT FROM d.session_id
WHERE with_deliveries
