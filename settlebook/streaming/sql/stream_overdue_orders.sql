SELECT order_id, CAST(order_date + INTERVAL 3 MONTH AS DATE) AS deadline, worth AS market_amount,
       first_paid_on
FROM whole_orders
LEFT JOIN (SELECT order_id, min(paid_on) AS first_paid_on
           FROM listed WHERE kind = 'accrual' AND amount > 0 GROUP BY order_id) USING (order_id)
WHERE worth > 0 AND deadline < (SELECT max(order_date) FROM order_lines)
  AND (first_paid_on IS NULL OR first_paid_on > deadline)
