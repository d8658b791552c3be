WITH payments AS (
    SELECT * FROM order_log WHERE event_type = 'pay' AND ts IS NOT NULL AND tx_id <> ''
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1
),
receipts AS (
    SELECT * FROM receipt_log WHERE ts IS NOT NULL AND tx_id <> ''
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1
)
SELECT tx_id, order_id, p.ts AS paid_ts, pay_channel, r.ts AS receipt_ts,
       CASE WHEN r.ts IS NULL THEN 'no_receipt'
            WHEN p.ts IS NULL THEN 'no_payment'
            WHEN abs(p.ts - r.ts) <= 5 THEN 'matched'
            ELSE 'out_of_time' END AS outcome
FROM payments p FULL JOIN receipts r USING (tx_id)
