WITH warned AS (SELECT user_id, count(*) AS warnings FROM ${stream_login_fail_pattern} GROUP BY user_id),
     listed AS (SELECT user_id, count(*) AS entries, sum(excess)::BIGINT AS dropped FROM ${days_over_cap} GROUP BY user_id),
     shopping AS (SELECT user_id, count(*) FILTER (behavior = 'pv') AS seen, count(*) FILTER (contains(behavior, 'buy')) AS bought
                  FROM behavior_log WHERE ts IS NOT NULL GROUP BY user_id)
SELECT user_id, coalesce(warnings, 0) AS login_warnings, coalesce(entries, 0) AS blacklist_entries,
       coalesce(dropped, 0) AS dropped_clicks, coalesce(seen, 0) AS views, coalesce(bought, 0) AS purchases
FROM warned FULL JOIN listed USING (user_id) LEFT JOIN shopping USING (user_id)
