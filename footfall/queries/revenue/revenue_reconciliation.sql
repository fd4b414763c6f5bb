WITH amounts AS (
    SELECT p.year, p.week, int_value::BIGINT AS paid, s.product, coalesce(partners, 0) AS partners,
           p.year IS NOT DISTINCT FROM s.year AND p.week IS NOT DISTINCT FROM s.week AS kept
    FROM params p
    JOIN session_rows s ON p.session_id IS NOT DISTINCT FROM s.session_id
    LEFT JOIN (
        SELECT session_id, count(*) AS partners FROM params WHERE key = 'product' GROUP BY ALL
    ) n ON p.session_id = n.session_id
    WHERE key = 'amount' AND int_value IS NOT NULL
)
SELECT year, week, sum(paid)::BIGINT AS raw_amount,
       sum(if(kept AND product IS NOT NULL, paid, 0))::BIGINT AS reported,
       sum(if(kept AND product IS NULL, paid, 0))::BIGINT AS without_product,
       sum(if(kept, 0, paid))::BIGINT AS cut_off,
       sum(paid * partners)::BIGINT AS joined_amount
FROM amounts
GROUP BY ALL
