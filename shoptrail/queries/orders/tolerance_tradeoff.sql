SELECT pay_channel, tolerance_seconds, count(*) FILTER (gap <= tolerance_seconds * 1000000) AS matched,
       count(*) AS receipts, matched / receipts AS match_rate
FROM ${receipt_gaps}, unnest([1, 2, 5, 10, 30, 60, 300, 3600]::DOUBLE[]) AS choices(tolerance_seconds)
GROUP BY pay_channel, tolerance_seconds
