WITH source AS ${action_records}
SELECT window_end, purchase_rnk AS rnk, item_id, purchases AS cnt FROM ${item_standings} WHERE purchase_rnk <= 3
