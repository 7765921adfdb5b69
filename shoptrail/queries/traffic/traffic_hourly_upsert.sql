SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (behavior = 'pv') AS pv, count(DISTINCT user_id) FILTER (behavior = 'pv') AS uv,
       count(*) FILTER (contains(behavior, 'buy')) AS purchases,
       count(DISTINCT user_id) FILTER (contains(behavior, 'buy')) AS buyers
FROM ${behaviors} WHERE ts IS NOT NULL GROUP BY window_end HAVING pv + purchases > 0
