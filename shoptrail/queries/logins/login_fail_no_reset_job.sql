WITH source AS ${login_records}
SELECT * FROM ${bursts_without_reset}
