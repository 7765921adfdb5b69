SELECT order_id,
       CASE WHEN pay_ts IS NULL THEN 'timeout'
            WHEN create_ts IS NULL OR create_ts > pay_ts THEN 'pay_without_create'
            WHEN pay_ts < create_ts + INTERVAL 15 MINUTE THEN 'paid'
            ELSE 'paid_late' END AS status,
       create_ts, pay_ts
FROM (SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts, min(ts) FILTER (event_type = 'pay') AS pay_ts
      FROM ${creates_and_pays} GROUP BY order_id)
