SELECT *, count(*) AS copies FROM web_events GROUP BY ALL
