WITH source AS ${order_events}, steps AS ${creates_and_pays}
SELECT order_id,
       CASE WHEN EXISTS (FROM steps WHERE steps.order_id = opening.order_id AND steps.event_type = 'pay'
                           AND steps.ts <= opening.ts + INTERVAL 15 MINUTE) THEN 'paid' ELSE 'timeout' END AS status,
       ts + INTERVAL 15 MINUTE AS deadline_ts
FROM (FROM steps QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY place) = 1) AS opening
WHERE event_type = 'create'
