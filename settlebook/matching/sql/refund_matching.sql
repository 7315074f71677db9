WITH named AS (
    SELECT order_id, bank_order_id, count(*) AS line_rows,
           coalesce(sum(points), 0) - coalesce(sum(qty * CAST(price AS DECIMAL(28,2))), 0) AS refund
    FROM order_lines GROUP BY ALL
), paid AS (
    SELECT order_id, bank_order_id, count(*) AS return_rows, sum(amount) AS net
    FROM settlements WHERE kind = 'return' GROUP BY ALL
)
SELECT order_id, bank_order_id, coalesce(line_rows, 0) AS line_count,
       coalesce(return_rows, 0) AS return_count, coalesce(refund, 0) AS expected,
       coalesce(net, 0) AS returned,
       CASE WHEN line_rows IS NULL THEN 'no_reference'
            WHEN bank_order_id NOT IN (SELECT bank_order_id FROM settlements) THEN 'report_missing'
            WHEN return_rows IS NULL THEN 'no_return'
            WHEN returned = expected THEN 'matched'
            ELSE 'amount_differs' END AS finding
FROM named FULL JOIN paid USING (order_id, bank_order_id)
WHERE order_id IS NOT NULL AND bank_order_id IS NOT NULL
