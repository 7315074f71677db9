SELECT doc_no, period, kind, CAST(amount AS DECIMAL(38,2)) AS amount, 'kept' AS origin
FROM sheet_cells
WHERE amount <> 0 AND (kind = 'points' OR period NOT IN (
    SELECT date_trunc('month', paid_on) - INTERVAL 1 MONTH FROM bank_orders
    WHERE paid_on BETWEEN DATE '2025-01-01' AND DATE '2025-02-28'))
UNION ALL
SELECT doc_no, period, kind, amount, 'reposted'
FROM sheet JOIN listed_sums USING (order_id)
WHERE period IN (DATE '2024-12-01', DATE '2025-01-01') AND amount <> 0
