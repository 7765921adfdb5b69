WITH source AS ${behaviors}
SELECT window_end, bits, count(DISTINCT user_id) AS uv_exact, count(DISTINCT bit_position % (1 << bits)) AS uv_hashed,
       uv_exact - uv_hashed AS lost
FROM ${hashed_views}, unnest([12, 16, 20, 27, 29]) AS sizes(bits) GROUP BY window_end, bits
