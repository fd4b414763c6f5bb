SELECT c.session_id, c.event_timestamp AS checkout_ms, min(p.event_timestamp) AS purchase_ms,
       if(purchase_ms IS NULL, 'timed_out', 'purchased') AS outcome
FROM (SELECT * FROM hits WHERE step = 'checkout') c
LEFT JOIN (SELECT * FROM hits WHERE step = 'purchase') p
    ON p.session_id = c.session_id
   AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + 1800000
GROUP BY c.session_id, c.event_timestamp
