WITH source AS ${behaviors},
     counts AS (
       SELECT window_end, item_id, count(DISTINCT user_id) AS visitors, count(*) AS views
       FROM ${hourly_windows} WHERE behavior = 'pv' AND item_id IS NOT NULL GROUP BY window_end, item_id)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY visitors DESC, item_id) AS rnk,
       item_id, visitors, views
FROM counts WHERE visitors > 0 QUALIFY rnk <= 3
