WITH payments AS (
    SELECT order_id, bank_order_id, paid_on, coalesce(sum(amount), 0) AS amount FROM listed GROUP BY ALL
), statement AS (
    SELECT order_id, payments.bank_order_id, paid_on, row_number() OVER in_turn AS payout_no, amount,
           points + sum(amount) OVER in_turn AS received, worth
    FROM payments JOIN whole_orders USING (order_id)
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY paid_on, payments.bank_order_id)
)
SELECT * EXCLUDE (worth), worth - received AS balance,
       CASE sign(received - worth)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
       END AS verdict
FROM statement
