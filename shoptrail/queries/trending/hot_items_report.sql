SELECT window_end,
       'time: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
         || string_agg('No' || rnk || ':  item_id=' || item_id || '  views=' || cnt, chr(10) ORDER BY rnk) AS report
FROM ${hot_items_backfill} GROUP BY window_end
