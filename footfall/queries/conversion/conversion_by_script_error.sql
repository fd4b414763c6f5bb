WITH stay_starts AS (
    SELECT session_id, event_timestamp, arg_max(step, hit_no) AS step,
           lead(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS end_ms
    FROM hits
    GROUP BY session_id, event_timestamp
),
stays AS (
    SELECT step, (end_ms IS NOT NULL)::INTEGER AS went_on,
           count(*) FILTER (event_name = 'script_error') AS errors, count(*) - errors AS others
    FROM session_events ASOF JOIN stay_starts s USING (session_id, event_timestamp)
    GROUP BY session_id, s.event_timestamp, step, end_ms
),
compared AS (
    SELECT step, errors, went_on,
           CASE WHEN errors > 0
               THEN avg(went_on) FILTER (errors = 0) OVER (PARTITION BY step, others)
           END AS expected
    FROM stays
)
SELECT step, count(*) FILTER (errors > 0) AS error_stays, count(expected) AS matched_stays,
       avg(went_on) FILTER (expected IS NOT NULL) * 100 AS error_rate,
       avg(expected) * 100 AS expected_rate,
       round(coalesce(sum(expected - went_on), 0), 6) AS lost_stays
FROM compared
GROUP BY step
