SELECT order_id, merged.status, history.status AS previous_status, merged.create_ts, merged.pay_ts
FROM (WITH source AS (FROM ${order_events} UNION ALL BY NAME FROM ${order_records}) FROM ${pay_statuses}) AS merged
LEFT JOIN ${stream_order_status} AS history USING (order_id)
