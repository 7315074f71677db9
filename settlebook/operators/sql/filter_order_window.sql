SELECT seq, order_id, campaign_id, order_date, qty, price,
       qty * CAST(price AS DECIMAL(38,2)) AS line_amount
FROM order_lines JOIN campaigns USING (campaign_id)
WHERE in_scope AND order_date BETWEEN DATE '2025-02-28' AND DATE '2025-05-31'
