WITH RECURSIVE places AS (
    SELECT *, row_number() OVER (PARTITION BY funnel ORDER BY step_no) AS place FROM funnel_steps
),
device_hits AS MATERIALIZED (
    SELECT user_pseudo_id AS device, event_timestamp AS ms, step,
           row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, param_pos, step)
               AS hit_no
    FROM dated_steps
    WHERE user_pseudo_id IS NOT NULL
),
reached AS (
    SELECT device, funnel, place, min(hit_no) AS hit_no, min(ms) AS entry_ms, min(ms) AS ms
    FROM device_hits JOIN places USING (step)
    WHERE place = 1
    GROUP BY ALL
    UNION ALL
    SELECT r.device, r.funnel, p.place, min(h.hit_no), r.entry_ms, min(h.ms)
    FROM reached r
    JOIN places p ON p.funnel = r.funnel AND p.place = r.place + 1
    JOIN device_hits h ON h.device = r.device AND h.step = p.step AND h.hit_no > r.hit_no
    WHERE h.ms - r.entry_ms <= 604800000
    GROUP BY ALL
)
SELECT funnel, step_no, step, count(device) AS devices, avg(ms - entry_ms) AS mean_ms
FROM places LEFT JOIN reached USING (funnel, place)
GROUP BY ALL
