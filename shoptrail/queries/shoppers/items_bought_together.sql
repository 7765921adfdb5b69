WITH baskets AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
  FROM (SELECT DISTINCT user_id, item_id FROM behavior_log
        WHERE contains(behavior, 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL)
), pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS buyers_both, a.buyers AS buyers_a, b.buyers AS buyers_b
  FROM baskets AS a JOIN baskets AS b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL
)
SELECT *, buyers_both * (SELECT count(DISTINCT user_id) FROM baskets) / (buyers_a * buyers_b) AS lift
FROM pairs WHERE buyers_both >= 2
