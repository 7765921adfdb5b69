-- Each row of "source" once for every one-hour window, sliding by five minutes, that holds it.
SELECT source.*, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * step) AS window_end
FROM source, range(1, 13) AS steps(step)
WHERE ts IS NOT NULL
