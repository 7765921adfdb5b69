SELECT seq, number[1] AS user_id, number[2] AS ad_id, text[3] AS province, text[4] AS city,
       CASE WHEN number[5] BETWEEN 0 AND 4102444799 THEN make_timestamp(number[5] * 1000000) END AS ts
FROM ${feed_fields}
WHERE feed = 'ad_click' AND user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
