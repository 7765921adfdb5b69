SELECT source, disorder_ms, count(*) FILTER (behind > disorder_ms * 1000) AS late_rows, count(*) AS total_rows,
       late_rows / total_rows AS late_share
FROM ${lags}, unnest([1, 3000, 10000, 60000, 600000, 3600000, 21600000]::BIGINT[]) AS choices(disorder_ms)
GROUP BY source, disorder_ms
