-- The views and purchases of each item in "source" per window, with its rank by each.
SELECT *,
       CASE WHEN views > 0 THEN row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) END AS view_rnk,
       CASE WHEN purchases > 0
            THEN row_number() OVER (PARTITION BY window_end ORDER BY purchases DESC, item_id) END AS purchase_rnk
FROM (
  SELECT window_end, item_id, count(*) FILTER (behavior = 'pv') AS views,
         count(*) FILTER (contains(behavior, 'buy')) AS purchases
  FROM ${hourly_windows} WHERE item_id IS NOT NULL GROUP BY window_end, item_id HAVING views + purchases > 0
)
