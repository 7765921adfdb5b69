WITH pauses AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 30 MINUTE AS after_pause
  FROM ${behaviors} WHERE user_id IS NOT NULL AND ts IS NOT NULL
), visits AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM pauses
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS actions, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (contains(behavior, 'buy')) AS purchases, count(DISTINCT item_id) AS distinct_items
FROM visits GROUP BY user_id, visit
