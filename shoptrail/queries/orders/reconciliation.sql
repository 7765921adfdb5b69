-- The payments in "source" set against "receipts".
SELECT pay.seq AS pay_seq, receipts.seq AS receipt_seq,
       CASE WHEN receipts.seq IS NULL THEN 'unmatched_pay' WHEN pay.seq IS NULL THEN 'unmatched_receipt'
            ELSE 'matched' END AS status,
       coalesce(pay.tx_id, receipts.tx_id) AS tx_id, order_id, pay.ts AS pay_ts, pay_channel, receipts.ts AS receipt_ts
FROM (FROM source WHERE tx_id <> '') AS pay
FULL JOIN receipts
  ON pay.tx_id = receipts.tx_id AND receipts.ts BETWEEN pay.ts - INTERVAL 5 SECOND AND pay.ts + INTERVAL 5 SECOND
