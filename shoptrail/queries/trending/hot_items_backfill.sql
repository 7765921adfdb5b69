WITH source AS ${behaviors}
SELECT window_end, view_rnk AS rnk, item_id, views AS cnt FROM ${item_standings} WHERE view_rnk <= 3
