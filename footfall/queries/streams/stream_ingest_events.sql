SELECT event_date, count(*) AS event_count, coalesce(sum(len(event_params)), 0)::BIGINT AS param_count
FROM exported
GROUP BY ALL
