-- The creates and pays in "source", numbered in time order.
SELECT *, row_number() OVER (ORDER BY ts, seq) AS place
FROM source WHERE event_type IN ('create', 'pay') AND order_id IS NOT NULL AND ts IS NOT NULL
