WITH segments AS (
    SELECT session_id, min(week_start) FILTER (key = 'step') AS week_start,
           first(string_value ORDER BY event_timestamp, param_pos, string_value)
               FILTER (key = 'source') AS source,
           first(string_value ORDER BY event_timestamp, param_pos, string_value)
               FILTER (key = 'device_type') AS device_type
    FROM params
    WHERE string_value IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY session_id
),
reached AS (
    SELECT week_start, unnest(list_distinct(steps)) AS step, source, device_type, steps[-1] AS ending
    FROM whole_sessions JOIN segments USING (session_id)
),
counts AS (
    SELECT week_start + shift AS week_start, step, source, device_type,
           count(*) FILTER (shift = 0) AS total,
           count(*) FILTER (shift = 0 AND step = ending) AS dropped,
           count(*) FILTER (shift = 7) AS previous_total,
           count(*) FILTER (shift = 7 AND step = ending) AS previous_dropped
    FROM (SELECT *, unnest([0, 7]) AS shift FROM reached)
    GROUP BY ALL
),
figures AS (
    SELECT *, total / nullif(sum(total) OVER step_week, 0) AS share,
           previous_total / nullif(sum(previous_total) OVER step_week, 0) AS old_share,
           (total - dropped) / nullif(total, 0) * 100 AS rate,
           (previous_total - previous_dropped) / nullif(previous_total, 0) * 100 AS old_rate
    FROM counts
    WINDOW step_week AS (PARTITION BY week_start, step)
)
SELECT * EXCLUDE (share, old_share, rate, old_rate),
       (share - old_share) * coalesce((rate + old_rate) / 2, rate, old_rate) AS mix_effect,
       coalesce(rate - old_rate, 0) * (share + old_share) / 2 AS rate_effect
FROM figures
WHERE share + old_share IS NOT NULL
