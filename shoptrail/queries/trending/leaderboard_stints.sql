WITH entries AS (
  SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
              IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS enters
  FROM ${hot_items_backfill}
), stints AS (
  SELECT *, count(*) FILTER (enters) OVER (PARTITION BY item_id ORDER BY window_end) AS stint FROM entries
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS window_count,
       min(rnk) AS best_rnk, max(cnt) AS peak_views
FROM stints GROUP BY item_id, stint
