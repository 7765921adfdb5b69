WITH source AS ${behavior_records}
SELECT window_end, count(DISTINCT bit_position) AS uv FROM ${hashed_views} GROUP BY window_end
