-- The actions with a user, an item and a time, numbered in time order.
SELECT *, row_number() OVER (ORDER BY ts, seq) AS place
FROM ${behaviors} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
