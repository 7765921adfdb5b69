WITH objects AS (
  SELECT seq, CASE WHEN json_valid(payload) THEN payload END AS message FROM action_messages
), members AS (
  SELECT seq, message,
         list_transform(json_extract(message, ['$.userId', '$.itemId', '$.categoryId', '$.timestamp']),
                        lambda m: CASE WHEN regexp_full_match(m::VARCHAR, '-?[0-9]+') THEN TRY_CAST(m::VARCHAR AS BIGINT) END) AS number
  FROM objects
)
SELECT seq, number[1] AS user_id, number[2] AS item_id, TRY_CAST(number[3] AS INTEGER) AS category_id,
       json_extract_string(message, '$.behavior') AS behavior,
       CASE WHEN number[4] BETWEEN 0 AND 4102444799999 THEN make_timestamp(number[4] * 1000) END AS ts
FROM members
WHERE json_type(message, '$.behavior') = 'VARCHAR'
  AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
