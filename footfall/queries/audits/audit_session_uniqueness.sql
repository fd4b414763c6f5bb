SELECT session_id, count(*) AS event_count,
       count(*) - count(DISTINCT (event_timestamp, event_name, event_params, user_id, user_pseudo_id))
           AS repeated_rows,
       count(DISTINCT user_pseudo_id) AS device_count,
       count(DISTINCT user_id) AS account_count,
       count(DISTINCT (year, week)) FILTER (year IS NOT NULL) AS week_count
FROM exported
GROUP BY session_id
HAVING repeated_rows > 0 OR device_count > 1 OR account_count > 1 OR week_count > 1
