SELECT epoch_ms(time_bucket(INTERVAL 6 HOUR, epoch_ms(event_timestamp)) - to_hours(back))
           AS window_start_ms,
       step, count(*) AS hits, max(event_timestamp) AS last_ms
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM dated_steps)
GROUP BY ALL
