SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM ${action_records}
