-- Each receipt with the microseconds to its nearest payment.
SELECT *, (SELECT min(abs(epoch_us(pay.ts) - epoch_us(receipt.ts))) FROM order_log AS pay
           WHERE pay.tx_id = receipt.tx_id AND pay.tx_id <> '') AS gap
FROM ${receipt_events} AS receipt WHERE ts IS NOT NULL
