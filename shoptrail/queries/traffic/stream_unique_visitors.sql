WITH source AS ${behaviors}
SELECT window_end, count(DISTINCT user_id) AS uv FROM ${hashed_views} GROUP BY window_end
