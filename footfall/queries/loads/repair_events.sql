WITH listed AS (
    SELECT 'step' AS key, step AS spelling FROM funnel_steps
    UNION SELECT 'product', product FROM product_catalog
),
spellings AS (
    SELECT map(list(folded), list(spelling)) AS by_folded
    FROM (
        SELECT key || ':' || translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded,
               min(spelling) AS spelling
        FROM listed GROUP BY folded HAVING count(*) = 1
    )
),
examined AS (
    SELECT *,
           [{
               'p': p,
               'folded': translate(trim(p.value.string_value, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               'moves': p.key = 'amount' AND p.value.int_value IS NULL
                        AND regexp_full_match(p.value.string_value, '-?[0-9]{1,9}')
           } FOR p IN event_params] AS entries
    FROM web_events, spellings
),
mended AS (
    SELECT *,
           CASE WHEN event_timestamp BETWEEN 1577836800 AND 1893455999 THEN 1000 ELSE 1 END AS factor,
           [CASE WHEN e.p.value IS NULL THEN e.p ELSE {'key': e.p.key, 'value': {
               'int_value': if(e.moves, try_cast(e.p.value.string_value AS INTEGER), e.p.value.int_value),
               'string_value': CASE
                   WHEN e.moves THEN NULL
                   WHEN e.p.key = 'currency' AND regexp_full_match(e.folded, '[A-Z]{3}') THEN e.folded
                   ELSE coalesce(by_folded[e.p.key || ':' || e.folded], e.p.value.string_value)
               END
           }} END FOR e IN entries] AS new_params
    FROM examined
)
SELECT event_timestamp * factor AS event_timestamp, event_name, new_params AS event_params,
       user_id, user_pseudo_id, session_id,
       ((factor > 1)::INTEGER + coalesce(len(
           [1 FOR pair IN list_zip(mended.event_params, new_params) IF pair[1] IS DISTINCT FROM pair[2]]
       ), 0))::INTEGER AS repairs
FROM mended
