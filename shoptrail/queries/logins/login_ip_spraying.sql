WITH source AS ${logins}
SELECT window_end, ip, count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
       count(*) FILTER (event_type = 'fail') AS fails, count(*) FILTER (event_type = 'success') AS successes
FROM ${hourly_windows} WHERE user_id IS NOT NULL AND ip <> '' GROUP BY window_end, ip HAVING failed_users >= 10
