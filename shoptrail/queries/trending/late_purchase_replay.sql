WITH source AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM ${action_records}
)
SELECT window_end, item_id,
       count(*) FILTER (watermark IS NULL OR window_end - INTERVAL 1 MILLISECOND > watermark) AS counted,
       count(*) FILTER (window_end - INTERVAL 1 MILLISECOND <= watermark) AS dropped
FROM ${hourly_windows} WHERE contains(behavior, 'buy') GROUP BY window_end, item_id
