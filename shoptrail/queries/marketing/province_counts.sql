-- The clicks in "source" per window and province.
SELECT time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end, province, count(*) AS cnt
FROM source, range(1, 721) AS steps(step) GROUP BY window_end, province
