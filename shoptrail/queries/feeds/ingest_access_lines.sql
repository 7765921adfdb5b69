SELECT * FROM ${access_records}
