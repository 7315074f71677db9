WITH strays AS (
    SELECT amount,
           row_number() OVER (PARTITION BY amount ORDER BY paid_on, bank_order_id, order_id NULLS LAST)
               AS pair_no,
           bank_order_id, order_id AS booked_order_id
    FROM listed ANTI JOIN whole_orders USING (order_id) WHERE kind = 'accrual' AND amount > 0
), short AS (
    SELECT shortfall AS amount, order_id AS matched_order_id,
           row_number() OVER (PARTITION BY shortfall ORDER BY order_date NULLS LAST, order_id) AS pair_no
    FROM paid_orders
)
SELECT strays.*, matched_order_id FROM strays LEFT JOIN short USING (amount, pair_no)
