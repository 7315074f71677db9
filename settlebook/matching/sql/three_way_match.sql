WITH erp AS (
    SELECT order_id, count(*) AS in_erp, coalesce(sum(erp_amount), 0) AS erp_amount FROM kept GROUP BY ALL
), paid AS (
    SELECT order_id, count(*) AS in_payouts, coalesce(sum(amount), 0) AS settled
    FROM settlements GROUP BY ALL
)
SELECT order_id,
       concat_ws(',', CASE WHEN in_erp IS NULL THEN 'erp' END, CASE WHEN worth IS NULL THEN 'orders' END,
                 CASE WHEN in_payouts IS NULL THEN 'payouts' END) AS missing_from,
       coalesce(in_erp, 0) AS document_count, coalesce(line_count, 0) AS line_count,
       coalesce(in_payouts, 0) AS transaction_count, erp_amount, worth AS market_amount, settled
FROM erp FULL JOIN whole_orders USING (order_id) FULL JOIN paid USING (order_id)
WHERE order_id IS NOT NULL AND missing_from <> ''
