SELECT * FROM ${login_records}
