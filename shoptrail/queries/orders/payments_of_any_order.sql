WITH steps AS ${creates_and_pays}
SELECT made.seq, coalesce(pay.order_id, made.order_id) AS order_id,
       CASE WHEN pay.ts IS NULL THEN 'timeout' ELSE 'paid' END AS status, made.ts AS create_ts, pay.ts AS pay_ts
FROM (FROM steps WHERE event_type = 'create') AS made
LEFT JOIN (FROM steps WHERE event_type = 'pay') AS pay
  ON pay.place > made.place AND pay.ts < made.ts + INTERVAL 15 SECOND
QUALIFY row_number() OVER (PARTITION BY made.seq ORDER BY pay.place) = 1
