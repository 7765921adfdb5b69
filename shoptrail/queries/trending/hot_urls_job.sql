SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rnk, url, cnt
FROM ${url_hits_per_window} QUALIFY rnk <= 5
