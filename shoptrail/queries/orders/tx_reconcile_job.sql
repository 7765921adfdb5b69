WITH source AS ${order_records}, receipts AS ${receipt_records}
SELECT * FROM ${reconciliation}
