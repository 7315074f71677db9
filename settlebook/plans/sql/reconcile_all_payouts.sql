WITH paid AS (
    SELECT order_id, sum(amount) FILTER (kind = 'accrual') AS accruals,
           sum(amount) FILTER (kind = 'return') AS refunds, max(paid_on) AS last_paid_on
    FROM listed GROUP BY order_id
), parts AS (
    SELECT doc_no, kept.order_id, worth AS market_amount, coalesce(accruals, 0) AS accrued,
           coalesce(refunds, 0) AS returned,
           coalesce(CASE WHEN written_at IS NOT NULL THEN points END, 0) AS points, last_paid_on
    FROM kept LEFT JOIN whole_orders USING (order_id) LEFT JOIN paid USING (order_id)
)
SELECT * EXCLUDE (last_paid_on), accrued + returned + points AS total, last_paid_on,
       CASE sign(total - market_amount)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
       END AS verdict
FROM parts
