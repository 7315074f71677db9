WITH paid AS (
    SELECT order_id, sum(amount) AS settled
    FROM settlements JOIN referenced USING (bank_order_id) GROUP BY order_id
)
SELECT doc_no, kept.order_id, whole_amount AS erp_amount, worth AS market_amount,
       CASE WHEN doc_no IN (SELECT doc_no FROM superseded) THEN 'cancelled' ELSE status END AS status,
       coalesce(settled, 0) + coalesce(CASE WHEN written_at IS NOT NULL THEN points END, 0) AS total,
       CASE sign(total - market_amount)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
       END AS verdict
FROM kept LEFT JOIN whole_orders USING (order_id) LEFT JOIN paid USING (order_id)
