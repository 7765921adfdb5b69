-- The rows of all typed logs, each with its values as one text.
SELECT 'behavior_log' AS source, seq, ts, json_array(user_id, item_id, category_id, behavior) AS event FROM ${behaviors}
UNION ALL SELECT 'login_log', seq, ts, json_array(user_id, ip, event_type) FROM ${logins}
UNION ALL SELECT 'ad_click_log', seq, ts, json_array(user_id, ad_id, province, city) FROM ${ad_clicks}
UNION ALL SELECT 'order_log', seq, ts, json_array(order_id, event_type, tx_id) FROM ${order_events}
UNION ALL SELECT 'receipt_log', seq, ts, json_array(tx_id, pay_channel) FROM ${receipt_events}
