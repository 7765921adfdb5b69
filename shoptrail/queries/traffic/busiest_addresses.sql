WITH addresses AS (
  SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, ip, count(*) AS hits, count(DISTINCT url) AS urls,
         count(DISTINCT user_name) FILTER (user_name <> '-') AS users,
         count(*) FILTER (regexp_matches(url, '\.(css|js|png|jpg|gif|svg|ico|woff2?)(\?|$)')) AS static_hits
  FROM ${access_records} GROUP BY window_end, ip
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, ip) AS rnk,
       ip, hits, urls, users, static_hits
FROM addresses QUALIFY rnk <= 5
