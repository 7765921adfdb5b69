SELECT window_end, province, row_number() OVER (PARTITION BY window_end, province ORDER BY cnt DESC, ad_id) AS rnk,
       ad_id, cnt
FROM (SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, province, ad_id, count(*) AS cnt
      FROM ${ad_click_cap} WHERE ad_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
QUALIFY rnk <= 3
