WITH accrued AS (
    SELECT order_id, amount, count(*) AS accrual_count, count(DISTINCT bank_order_id) AS payout_count
    FROM settlements WHERE kind = 'accrual' AND order_id IS NOT NULL AND amount > 0 GROUP BY ALL
), justified AS (
    SELECT order_id, qty * CAST(price AS DECIMAL(28,2)) - coalesce(points, 0) AS amount, count(*) AS line_rows
    FROM order_lines GROUP BY ALL
)
SELECT accrued.*, coalesce(line_rows, 0) AS line_count,
       accrual_count - coalesce(line_rows, 1) AS extra_count,
       extra_count * CAST(accrued.amount AS DECIMAL(38,2)) AS extra_amount
FROM accrued LEFT JOIN justified USING (order_id, amount) WHERE extra_count > 0
