SELECT ad_id, ts::DATE AS day, count(*) AS raw_clicks, count(*) FILTER (passes) AS passed_clicks,
       count(*) FILTER (NOT passes) AS dropped_clicks, count(DISTINCT user_id) FILTER (NOT passes) AS blacklisted_users,
       dropped_clicks / raw_clicks AS dropped_share
FROM (SELECT *, seq IN (SELECT seq FROM ${ad_click_cap}) AS passes FROM ${ad_clicks})
WHERE ad_id IS NOT NULL AND ts IS NOT NULL GROUP BY ad_id, day
