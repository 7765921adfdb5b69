WITH source AS ${order_records}, receipts AS ${receipt_records}
SELECT * EXCLUDE (status) FROM ${reconciliation} WHERE status = 'matched'
