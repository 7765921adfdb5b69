SELECT seq, text[1] AS tx_id, text[2] AS pay_channel,
       CASE WHEN number[3] BETWEEN 0 AND 4102444799 THEN make_timestamp(number[3] * 1000000) END AS ts
FROM ${feed_fields}
WHERE feed = 'receipt' AND ts IS NOT NULL
