WITH judged AS (
    SELECT delivery_no, event_timestamp,
           coalesce(event_timestamp::HUGEINT * 1000 <= epoch_us(received_at), false) AS valid
    FROM event_deliveries
),
watermarks AS (
    SELECT delivery_no,
           (SELECT max(event_timestamp) - 259200000
            FROM judged j WHERE valid AND j.delivery_no < d.delivery_no) AS watermark_ms
    FROM (SELECT DISTINCT delivery_no FROM judged) d
)
SELECT delivery_no, watermark_ms,
       count(*) FILTER (valid AND coalesce(event_timestamp >= watermark_ms, true)) AS on_time,
       count(*) FILTER (valid AND event_timestamp < watermark_ms) AS late,
       count(*) FILTER (NOT valid) AS invalid
FROM judged JOIN watermarks USING (delivery_no)
GROUP BY delivery_no, watermark_ms
