WITH source AS ${logins},
     run_ends AS (
       SELECT *, place - lag(place, 1, 0) OVER (PARTITION BY user_id ORDER BY place) - 1 AS fails_before,
              row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY place) AS nth_from_address
       FROM ${attempts_in_order} WHERE NOT failed)
SELECT seq, user_id, ip, ts, fails_before,
       (SELECT count(*) FROM ${behaviors} AS sale
        WHERE contains(behavior, 'buy') AND sale.user_id = run_ends.user_id
          AND sale.ts >= run_ends.ts AND sale.ts < run_ends.ts + INTERVAL 24 HOUR) AS purchases
FROM run_ends WHERE event_type = 'success' AND fails_before >= 2 AND ip <> '' AND nth_from_address = 1
