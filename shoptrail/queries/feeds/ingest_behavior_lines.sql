SELECT * FROM ${behavior_records}
