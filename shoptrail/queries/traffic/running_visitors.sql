WITH source AS ${behaviors},
     marked AS (
       SELECT *, row_number() OVER (PARTITION BY window_end, bit_position ORDER BY ts, seq) = 1 AS sets_bit
       FROM ${hashed_views})
SELECT seq, window_end, ts, count(*) FILTER (sets_bit) OVER (PARTITION BY window_end ORDER BY ts, seq) AS uv FROM marked
