SELECT user_id, ad_id, ts::DATE AS day, list(ts ORDER BY ts)[101] AS flagged_ts,
       'more than 100 clicks on one ad in a day' AS message
FROM ${ad_clicks} WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, ad_id, day HAVING count(*) > 100
