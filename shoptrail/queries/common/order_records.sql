SELECT seq, number[1] AS order_id, text[2] AS event_type, text[3] AS tx_id,
       CASE WHEN number[4] BETWEEN 0 AND 4102444799 THEN make_timestamp(number[4] * 1000000) END AS ts
FROM ${feed_fields}
WHERE feed = 'order' AND order_id IS NOT NULL AND ts IS NOT NULL
