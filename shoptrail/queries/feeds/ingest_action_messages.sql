SELECT * FROM ${action_records}
