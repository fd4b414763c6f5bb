WITH RECURSIVE places AS (
    SELECT *, row_number() OVER (PARTITION BY funnel ORDER BY step_no) AS place FROM funnel_steps
),
starts AS (SELECT session_id, week_start FROM hits WHERE hit_no = 1),
reached AS (
    SELECT session_id, funnel, place, min(hit_no) AS hit_no
    FROM hits JOIN places USING (step)
    WHERE place = 1
    GROUP BY ALL
    UNION ALL
    SELECT r.session_id, r.funnel, p.place, min(h.hit_no)
    FROM reached r
    JOIN places p ON p.funnel = r.funnel AND p.place = r.place + 1
    JOIN hits h ON h.session_id = r.session_id AND h.step = p.step AND h.hit_no > r.hit_no
    GROUP BY ALL
),
counts AS (
    SELECT week_start, funnel, step_no, step, count(session_id) AS sessions
    FROM (SELECT *, unnest((SELECT list(DISTINCT week_start) FROM starts)) AS week_start FROM places)
    LEFT JOIN (SELECT * FROM reached JOIN starts USING (session_id)) USING (week_start, funnel, place)
    GROUP BY ALL
)
SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY week_start, funnel ORDER BY step_no), 0)
              AS share_of_previous
FROM counts
