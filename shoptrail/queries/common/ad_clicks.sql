-- The stored log with its instants as UTC clock times.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM ad_click_log
