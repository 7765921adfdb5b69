SELECT time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end, count(*) AS pv
FROM ${behavior_records} WHERE behavior = 'pv' GROUP BY window_end
