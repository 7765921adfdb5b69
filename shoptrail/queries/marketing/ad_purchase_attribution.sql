WITH passed AS (SELECT * FROM ${ad_click_cap} WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL),
     credited AS (
       SELECT sale.user_id, passed.ad_id
       FROM ${behaviors} AS sale JOIN passed
         ON passed.user_id = sale.user_id AND passed.ts <= sale.ts AND passed.ts > sale.ts - INTERVAL 24 HOUR
       WHERE contains(sale.behavior, 'buy')
       QUALIFY row_number() OVER (PARTITION BY sale.seq ORDER BY passed.ts DESC, passed.seq DESC) = 1)
SELECT ad_id, passed_clicks, count(user_id) AS purchases, count(DISTINCT user_id) AS buyers
FROM (SELECT ad_id, count(*) AS passed_clicks FROM passed GROUP BY ad_id) LEFT JOIN credited USING (ad_id) GROUP BY ALL
