SELECT source, ts::DATE AS day, count(*) AS total_rows, count(*) FILTER (behind > 0) AS out_of_order,
       count(*) FILTER (behind > if(source IN ('login_log', 'receipt_log'), 3000000, 1000)) AS beyond_delay,
       max(behind) // 1000 AS max_lag_ms
FROM ${lags} GROUP BY source, day
