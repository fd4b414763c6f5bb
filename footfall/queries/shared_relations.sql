-- Relations that the statements in this folder share.
WITH every_event AS NOT MATERIALIZED (
    SELECT *,
           year(epoch_ms(event_timestamp)) AS year,
           week(epoch_ms(event_timestamp)) AS week,
           epoch_ms(event_timestamp)::DATE AS event_date,
           date_trunc('week', epoch_ms(event_timestamp))::DATE AS week_start,
           date_trunc('month', epoch_ms(event_timestamp))::DATE AS month_start,
           coalesce([p.value.string_value FOR p IN event_params IF p.key = 'step'], []) AS event_steps,
           list_sum([p.value.int_value FOR p IN event_params IF p.key = 'amount']) AS event_amount
    FROM (SELECT * FROM web_events UNION ALL BY NAME SELECT * FROM event_deliveries)
),
every_param AS NOT MATERIALIZED (
    SELECT *, entry.key AS key, entry.value.int_value AS int_value,
           entry.value.string_value AS string_value
    FROM (
        SELECT *, unnest(event_params) AS entry,
               (generate_subscripts(event_params, 1) - 1)::INTEGER AS param_pos
        FROM every_event
    )
),
exported AS (SELECT * FROM every_event WHERE delivery_no IS NULL),
params AS (SELECT * FROM every_param WHERE delivery_no IS NULL),
device_events AS (
    SELECT * FROM exported WHERE event_timestamp IS NOT NULL AND user_pseudo_id IS NOT NULL
),
session_events AS (
    SELECT * FROM exported WHERE event_timestamp IS NOT NULL AND session_id IS NOT NULL
),
-- Sessions are built twice: from the export alone, and with the deliveries.
every_kept_param AS (
    SELECT * FROM (
        SELECT *, false AS with_deliveries FROM params UNION ALL SELECT *, true FROM every_param
    )
    WINDOW by_time AS (PARTITION BY with_deliveries, session_id ORDER BY event_timestamp NULLS LAST)
    QUALIFY year IS NOT DISTINCT FROM first_value(year) OVER by_time
        AND week IS NOT DISTINCT FROM first_value(week) OVER by_time
),
every_session AS (
    SELECT with_deliveries, session_id, min(user_pseudo_id) AS user_pseudo_id, week, year,
           list(string_value ORDER BY event_timestamp, param_pos, string_value NULLS FIRST)
               FILTER (key = 'step') AS steps,
           string_agg(string_value, '' ORDER BY event_timestamp, param_pos, string_value)
               FILTER (key = 'product') AS product,
           (sum(int_value) FILTER (key = 'amount'))::BIGINT AS amount,
           string_agg(string_value, '' ORDER BY event_timestamp, param_pos, string_value)
               FILTER (key = 'currency') AS currency
    FROM every_kept_param
    GROUP BY with_deliveries, session_id, week, year
),
session_rows AS (SELECT * EXCLUDE (with_deliveries) FROM every_session WHERE NOT with_deliveries),
every_step_count AS (
    SELECT with_deliveries, year, week, step,
           count(*) AS total, count(*) FILTER (list_last(steps) = step) AS dropped
    FROM (SELECT *, unnest(list_distinct(steps)) AS step FROM every_session)
    GROUP BY ALL
),
earliest_year_counts AS (
    SELECT *, (total - dropped) / total * 100 AS rate
    FROM every_step_count
    WHERE NOT with_deliveries
    QUALIFY row_number() OVER (PARTITION BY step, week ORDER BY year) = 1
),
conversion_report AS (
    SELECT total, dropped, round((total - dropped) / total * 100 * 100) / 100 AS conversion_rate,
           step, week, year
    FROM (
        SELECT step, week, min(year) AS year,
               sum(total)::BIGINT AS total, sum(dropped)::BIGINT AS dropped
        FROM every_step_count
        WHERE NOT with_deliveries
        GROUP BY ALL
    )
),
step_paths AS (
    SELECT session_id, week,
           list(string_value ORDER BY event_timestamp, param_pos, string_value NULLS FIRST) AS steps
    FROM (
        SELECT * FROM params
        WHERE key = 'step'
        QUALIFY week IS NOT DISTINCT FROM
            first_value(week) OVER (PARTITION BY session_id ORDER BY event_timestamp NULLS LAST)
    )
    GROUP BY session_id, week
),
dated_steps AS (
    SELECT *, string_value AS step FROM params
    WHERE key = 'step' AND string_value IS NOT NULL AND event_timestamp IS NOT NULL
),
hits AS MATERIALIZED (
    SELECT session_id, event_timestamp, week_start, month_start, step,
           row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, param_pos, step)
               AS hit_no
    FROM dated_steps
    WHERE session_id IS NOT NULL
),
whole_session_counts AS (
    SELECT week_start, step, count(*) AS total, count(*) FILTER (step = last_step) AS dropped
    FROM (
        SELECT min(week_start) AS week_start, arg_max(step, hit_no) AS last_step,
               unnest(list(DISTINCT step)) AS step
        FROM hits
        GROUP BY session_id
    )
    GROUP BY ALL
),
whole_sessions AS (
    SELECT *
    FROM (
        SELECT session_id, min(event_timestamp) AS start_ms, max(event_timestamp) AS end_ms,
               count(*) AS event_count, sum(event_amount)::BIGINT AS amount
        FROM session_events
        GROUP BY ALL
    )
    LEFT JOIN (SELECT session_id, list(step ORDER BY hit_no) AS steps FROM hits GROUP BY ALL)
        USING (session_id)
),
visits AS (
    SELECT user_pseudo_id, visit_no, min(event_timestamp) AS start_ms,
           max(event_timestamp) AS end_ms, count(*) AS event_count,
           count(DISTINCT session_id) AS session_ids,
           bool_or(list_contains(event_steps, 'purchase')) AS purchased
    FROM (
        SELECT *, 1 + count(*) FILTER (pause > 1800000)
                      OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_no
        FROM (
            SELECT *, event_timestamp - lag(event_timestamp)
                          OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
            FROM device_events
        )
    )
    GROUP BY ALL
),
item_lines AS (
    SELECT *, products[line_no] AS product, amounts[line_no] AS amount
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(products), len(amounts)))) AS line_no
        FROM (
            SELECT *,
                   [p.value.string_value FOR p IN event_params IF p.key = 'product'] AS products,
                   [p.value.int_value FOR p IN event_params IF p.key = 'amount'] AS amounts,
                   [p.value.string_value FOR p IN event_params IF p.key = 'currency'][1] AS currency
            FROM exported
        )
    )
)
