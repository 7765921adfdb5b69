"""Models trained on the event logs. Days are represented as UTC days since the Unix epoch."""
