SELECT ts::DATE AS day, pay_channel, count(*) AS receipts, count(*) FILTER (gap <= 5000000) AS on_time,
       count(*) FILTER (gap > 5000000) AS off_time, count(*) FILTER (gap IS NULL) AS no_payment,
       on_time / receipts AS match_rate
FROM ${receipt_gaps} GROUP BY day, pay_channel
