SELECT seq, number[1] AS user_id, text[2] AS ip, text[3] AS event_type,
       CASE WHEN number[4] BETWEEN 0 AND 4102444799 THEN make_timestamp(number[4] * 1000000) END AS ts
FROM ${feed_fields}
WHERE feed = 'login' AND user_id IS NOT NULL AND ts IS NOT NULL
