SELECT * FROM ${order_deadline_verdict}
