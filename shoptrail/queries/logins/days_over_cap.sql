SELECT user_id, count(*) - 100 AS excess
FROM ${ad_clicks} WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, ad_id, ts::DATE HAVING excess > 0
