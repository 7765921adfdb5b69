SELECT * FROM ${receipt_records}
