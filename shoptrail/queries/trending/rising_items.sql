WITH counts AS ${item_window_counts},
     gains AS (
       SELECT this.window_end, this.item_id, this.views AS cnt, coalesce(earlier.views, 0) AS previous_cnt,
              cnt - previous_cnt AS gain
       FROM counts AS this LEFT JOIN counts AS earlier
         ON earlier.item_id = this.item_id AND earlier.window_end = this.window_end - INTERVAL 1 HOUR)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rnk,
       item_id, cnt, previous_cnt, gain
FROM gains WHERE gain > 0 QUALIFY rnk <= 3
