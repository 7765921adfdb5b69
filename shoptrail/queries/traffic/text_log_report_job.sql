WITH writable AS (SELECT seq FROM feed_lines WHERE NOT regexp_matches(line, '[\r\n]')),
order_steps AS (FROM ${order_records} SEMI JOIN writable USING (seq)),
marks AS (
  SELECT ts, true AS hit FROM ${access_records}
  WHERE seq IN (SELECT seq FROM access_lines WHERE NOT regexp_matches(line, '[\r\n]'))
  UNION ALL BY NAME
  SELECT ts, CASE WHEN behavior = 'pv' THEN user_id END AS viewer FROM ${behavior_records} SEMI JOIN writable USING (seq)
  UNION ALL BY NAME
  SELECT ts, event_type = 'fail' AND lag(event_type) OVER account = 'fail'
             AND lag(ts) OVER account > ts - INTERVAL 2 SECOND AS warning
  FROM ${login_records} SEMI JOIN writable USING (seq) WINDOW account AS (PARTITION BY user_id ORDER BY ts, seq)
  UNION ALL BY NAME
  SELECT ts, event_type = 'create' AND NOT EXISTS (
    FROM order_steps AS pay
    WHERE pay.order_id = made.order_id AND pay.event_type = 'pay' AND pay.ts < made.ts + INTERVAL 15 SECOND
      AND (pay.ts, pay.seq) > (made.ts, made.seq)
  ) AS timeout
  FROM order_steps AS made
)
SELECT time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end, count(hit) AS hits, count(viewer) AS pv,
       count(DISTINCT viewer) AS uv, count(*) FILTER (warning) AS login_warnings,
       count(*) FILTER (timeout) AS order_timeouts
FROM marks GROUP BY window_end
