WITH routes AS (
    SELECT list(step ORDER BY hit_no) AS steps
    FROM (
        SELECT * FROM hits
        QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY session_id ORDER BY hit_no)
    )
    GROUP BY session_id
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, len(steps), steps))::INTEGER AS path_rank,
       steps, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS session_share
FROM routes
GROUP BY steps
QUALIFY path_rank <= 50
