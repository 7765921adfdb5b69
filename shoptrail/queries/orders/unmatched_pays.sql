WITH source AS ${order_events}, receipts AS ${receipt_events}
SELECT seq, order_id, event_type, tx_id, ts AS pay_ts
FROM source WHERE seq IN (SELECT pay_seq FROM ${reconciliation} WHERE status = 'unmatched_pay')
