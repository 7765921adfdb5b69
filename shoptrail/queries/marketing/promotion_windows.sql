-- Each promotion event once for every window that holds it.
SELECT time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(10 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, channel, behavior
FROM ${app_events}, range(360) AS steps(step)
WHERE ts IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
