SELECT count(*) FILTER (step = 'landing') AS landing,
       count(*) FILTER (step = 'checkout') AS checkout,
       count(*) FILTER (step = 'login-options') AS login_options,
       count(*) FILTER (step = 'sign-up') AS sign_up,
       count(*) FILTER (step = 'purchase') AS purchase,
       year, week
FROM (
    SELECT DISTINCT session_id, year, week, CASE WHEN key = 'step' THEN string_value END AS step
    FROM every_kept_param
    WHERE NOT with_deliveries
)
GROUP BY year, week
QUALIFY row_number() OVER (PARTITION BY week ORDER BY year) = 1
