WITH stored AS (SELECT * EXCLUDE (seq) FROM ${behaviors}),
     added AS (SELECT * EXCLUDE (seq) FROM ${behavior_records} EXCEPT SELECT * FROM stored)
SELECT ts::DATE AS day, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after
FROM (SELECT ts, false AS is_new FROM stored UNION ALL SELECT ts, true FROM added)
GROUP BY day
