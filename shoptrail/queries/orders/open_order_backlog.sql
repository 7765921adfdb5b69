SELECT date_trunc('minute', create_ts) + to_minutes(step) AS minute_ts, count(*) AS open_orders
FROM ${stream_order_status}, range(16) AS steps(step)
WHERE minute_ts >= create_ts AND minute_ts < create_ts + INTERVAL 15 MINUTE AND (pay_ts IS NULL OR minute_ts < pay_ts)
GROUP BY minute_ts
