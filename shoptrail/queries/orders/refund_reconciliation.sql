WITH steps AS ${order_events}, traced AS (
  SELECT refund.seq AS refund_seq, refund.order_id, refund.tx_id, refund.ts AS refund_ts,
         pay.seq AS pay_seq, pay.order_id AS pay_order_id, pay.ts AS pay_ts
  FROM (FROM steps WHERE event_type = 'refund') AS refund
  LEFT JOIN (FROM steps WHERE event_type = 'pay' AND tx_id <> '') AS pay
    ON pay.tx_id = refund.tx_id AND pay.ts <= refund.ts
  QUALIFY row_number() OVER (PARTITION BY refund.seq ORDER BY pay.ts DESC, pay.seq DESC) = 1
)
SELECT refund_seq, order_id, tx_id, refund_ts,
       CASE WHEN pay_seq IS NULL THEN 'unmatched_refund'
            WHEN row_number() OVER (PARTITION BY pay_seq ORDER BY refund_ts, refund_seq) = 1 THEN 'matched'
            ELSE 'repeated_refund' END AS status,
       pay_seq, pay_order_id, pay_ts,
       CASE WHEN pay_seq IS NOT NULL THEN EXISTS (
         FROM ${receipt_events} AS receipt
         WHERE receipt.tx_id = traced.tx_id AND abs(epoch_us(receipt.ts) - epoch_us(pay_ts)) <= 5000000
       ) END AS pay_received
FROM traced
