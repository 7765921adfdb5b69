WITH source AS ${behaviors}
SELECT window_end, category_id,
       row_number() OVER (PARTITION BY window_end, category_id ORDER BY count(*) DESC, item_id) AS rnk,
       item_id, count(*) AS cnt
FROM ${hourly_windows} WHERE behavior = 'pv' AND item_id IS NOT NULL
GROUP BY window_end, category_id, item_id QUALIFY rnk <= 3
