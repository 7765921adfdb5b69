WITH source AS ${logins}
SELECT * FROM ${bursts}
