SELECT string_value, count(user_pseudo_id) AS users, week
FROM (SELECT DISTINCT string_value, week, user_pseudo_id FROM params WHERE key = 'step')
GROUP BY ALL
