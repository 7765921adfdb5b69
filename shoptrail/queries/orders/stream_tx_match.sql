WITH source AS ${order_events}, receipts AS ${receipt_events}
SELECT * EXCLUDE (status) FROM ${reconciliation} WHERE status = 'matched'
