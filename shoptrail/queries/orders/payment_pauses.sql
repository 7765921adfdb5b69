WITH source AS ${order_events},
     pauses AS (
       SELECT ts::DATE AS day, ts AS start_ts, lead(ts) OVER (ORDER BY place) AS end_ts,
              lead(place) OVER (ORDER BY place) - place - 1 AS creates
       FROM ${creates_and_pays} WHERE event_type = 'pay')
SELECT day, row_number() OVER (PARTITION BY day ORDER BY end_ts - start_ts DESC, start_ts) AS rnk, start_ts, end_ts,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1000000 AS seconds, creates
FROM pauses WHERE end_ts > start_ts QUALIFY rnk <= 10
