WITH RECURSIVE addresses AS (SELECT DISTINCT user_id, ip FROM login_log WHERE user_id IS NOT NULL AND ip <> ''),
     walks AS (
       SELECT user_id, 0::BIGINT AS steps, user_id AS origin FROM ${days_over_cap}
       UNION
       SELECT user_id, steps + 1, origin
       FROM (SELECT DISTINCT ip, steps, origin FROM walks JOIN addresses USING (user_id) WHERE steps < 4)
       JOIN addresses USING (ip))
SELECT user_id, min(steps) AS hops, first(origin ORDER BY steps, origin) AS source_user_id FROM walks GROUP BY user_id
