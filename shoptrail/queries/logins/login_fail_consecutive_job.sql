WITH source AS ${login_records}
SELECT *, 'two failed logins in a row' AS message FROM ${failure_pairs}
