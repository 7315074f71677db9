SELECT order_id, worth AS market_amount, coalesce(points, 0) + coalesce(settled, 0) AS total,
       CASE sign(total - market_amount)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
       END AS verdict
FROM whole_orders
FULL JOIN (SELECT order_id, sum(amount) AS settled FROM settlements GROUP BY ALL) USING (order_id)
WHERE order_id IS NOT NULL
