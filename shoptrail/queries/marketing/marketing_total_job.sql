SELECT window_start, window_end, 'app marketing' AS channel, 'total' AS behavior, count(*) AS cnt
FROM ${promotion_windows} GROUP BY window_start, window_end
