SELECT source, ts, epoch_us(max(ts) OVER (PARTITION BY source ORDER BY seq)) - epoch_us(ts) AS behind
FROM ${arrivals} WHERE ts IS NOT NULL
