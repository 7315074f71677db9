WITH RECURSIVE found (bank_order_id, round_no) USING KEY (bank_order_id) AS (
    SELECT DISTINCT bank_order_id, 0 FROM order_lines
    WHERE bank_order_id IS NOT NULL AND order_id IN (
        SELECT order_id FROM erp_docs WHERE doc_no IS NOT NULL AND export_month = DATE '2025-01-01')
    UNION ALL
    SELECT DISTINCT bank_order_id, round_no + 1
    FROM (SELECT DISTINCT order_id, round_no FROM found JOIN settlements USING (bank_order_id))
    JOIN order_lines USING (order_id)
    WHERE bank_order_id NOT IN (SELECT bank_order_id FROM recurring.found)
)
SELECT bank_order_id, round_no, count(kind) AS transactions
FROM found LEFT JOIN settlements USING (bank_order_id) GROUP BY ALL
