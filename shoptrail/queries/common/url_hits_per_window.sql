SELECT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end, url, count(*) AS cnt
FROM ${access_records}, range(1, 13) AS steps(step) GROUP BY window_end, url
