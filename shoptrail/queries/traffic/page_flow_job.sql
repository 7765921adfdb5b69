WITH hits AS (
  SELECT url,
         CASE WHEN lag(ts) OVER visitor >= ts - INTERVAL 30 MINUTE THEN lag(url) OVER visitor END AS previous,
         CASE WHEN lead(ts) OVER visitor <= ts + INTERVAL 30 MINUTE THEN lead(url) OVER visitor END AS following
  FROM ${access_records} WHERE NOT starts_with(url, '/static/')
  WINDOW visitor AS (PARTITION BY ip, user_name ORDER BY ts, seq)
), steps AS (
  SELECT previous AS from_url, url AS to_url FROM hits UNION ALL SELECT url, NULL FROM hits WHERE following IS NULL
)
SELECT from_url, to_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM steps GROUP BY from_url, to_url
