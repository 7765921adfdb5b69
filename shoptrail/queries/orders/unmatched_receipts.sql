WITH source AS ${order_events}, receipts AS ${receipt_events}
SELECT receipt_seq AS seq, tx_id, pay_channel, receipt_ts FROM ${reconciliation} WHERE status = 'unmatched_receipt'
