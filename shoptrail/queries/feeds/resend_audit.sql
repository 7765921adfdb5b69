SELECT source, ts::DATE AS day, count(*) FILTER (nth = 1) AS events, count(*) FILTER (nth > 1) AS extra_rows,
       max(nth) AS most_copies
FROM (SELECT *, row_number() OVER (PARTITION BY source, ts, event) AS nth FROM ${arrivals})
GROUP BY source, day
