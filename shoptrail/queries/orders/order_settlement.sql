WITH first_pays AS (
  SELECT order_id, first(tx_id ORDER BY ts, seq) AS tx_id
  FROM order_log WHERE event_type = 'pay' AND ts IS NOT NULL GROUP BY order_id
), candidates AS (
  SELECT placed.*, first_pays.tx_id, receipt.seq, receipt.ts AS receipt_ts, pay_channel,
         abs(epoch_us(receipt.ts) - epoch_us(pay_ts)) AS gap
  FROM ${stream_order_status} AS placed LEFT JOIN first_pays USING (order_id)
  LEFT JOIN (FROM ${receipt_events} WHERE tx_id <> '' AND ts IS NOT NULL) AS receipt ON receipt.tx_id = first_pays.tx_id
)
SELECT order_id, status,
       CASE WHEN pay_ts IS NULL THEN 'no_payment' WHEN gap IS NULL THEN 'no_receipt'
            WHEN gap <= 5000000 THEN 'settled' ELSE 'off_time' END AS settlement,
       create_ts, pay_ts, tx_id, receipt_ts, pay_channel
FROM candidates QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY gap, seq) = 1
