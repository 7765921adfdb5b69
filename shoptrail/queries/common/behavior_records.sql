SELECT seq, number[1] AS user_id, number[2] AS item_id, TRY_CAST(number[3] AS INTEGER) AS category_id, text[4] AS behavior,
       CASE WHEN number[5] BETWEEN 0 AND 4102444799 THEN make_timestamp(number[5] * 1000000) END AS ts
FROM ${feed_fields}
WHERE feed = 'behavior' AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
