WITH actions AS ${item_actions}
SELECT seq, user_id, item_id, ts AS cart_ts,
       CASE WHEN ts + INTERVAL 24 HOUR <= (SELECT max(ts) FROM actions) THEN 'abandoned' ELSE 'pending' END AS status
FROM actions AS cart
WHERE behavior = 'cart' AND NOT EXISTS (
  FROM actions AS sale
  WHERE contains(sale.behavior, 'buy') AND sale.user_id = cart.user_id AND sale.item_id = cart.item_id
    AND sale.place > cart.place AND sale.ts < cart.ts + INTERVAL 24 HOUR)
