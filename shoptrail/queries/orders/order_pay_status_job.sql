WITH source AS ${order_records}
SELECT * FROM ${pay_statuses}
