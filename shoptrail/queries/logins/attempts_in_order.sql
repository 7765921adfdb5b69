-- The attempts in "source", numbered in time order, each with the one before it.
SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed, row_number() OVER by_user AS place,
       lag(ts) OVER by_user AS previous_ts, lag(event_type) OVER by_user AS previous_type
FROM source WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id ORDER BY ts, seq)
