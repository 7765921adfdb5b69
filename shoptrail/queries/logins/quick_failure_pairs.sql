SELECT * FROM ${failure_pairs} WHERE last_fail_ts < first_fail_ts + INTERVAL 2 SECOND
