WITH source AS ${behaviors}
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ${hourly_windows} WHERE behavior = 'pv' GROUP BY window_end
