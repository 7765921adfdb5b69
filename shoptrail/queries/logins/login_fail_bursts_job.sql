WITH source AS ${login_records}
SELECT *, fail_count || ' failed logins within 2 s' AS message FROM ${bursts}
