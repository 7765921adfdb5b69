WITH source AS ${order_events}
SELECT * FROM ${pay_statuses}
