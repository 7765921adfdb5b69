SELECT seq, user_id, previous_ts AS first_fail_ts, ts AS last_fail_ts
FROM ${attempts_in_order} WHERE failed AND previous_type = 'fail'
