WITH actions AS ${item_actions},
     viewed AS (SELECT user_id, item_id, min(place) AS since FROM actions WHERE behavior = 'pv' GROUP BY ALL),
     wanted AS (SELECT user_id, item_id, min(place) AS since FROM actions JOIN viewed USING (user_id, item_id)
                WHERE behavior IN ('cart', 'fav') AND place > viewed.since GROUP BY ALL),
     bought AS (SELECT user_id, item_id, min(place) AS since FROM actions JOIN wanted USING (user_id, item_id)
                WHERE contains(behavior, 'buy') AND place > wanted.since GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(wanted.since) AS interested, count(bought.since) AS buyers
FROM viewed LEFT JOIN wanted USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id) GROUP BY item_id
