SELECT *,
       CASE WHEN baseline > 0 AND baseline < 1
            THEN (dropped / total - baseline) / sqrt(baseline * (1 - baseline) / total)
       END AS z_score,
       coalesce(z_score > 3.09, false) AS alert
FROM (
    SELECT *, (SELECT sum(b.dropped) / sum(b.total)
               FROM whole_session_counts b
               WHERE b.step = c.step AND c.week_start - b.week_start BETWEEN 7 AND 56) AS baseline
    FROM whole_session_counts c
)
