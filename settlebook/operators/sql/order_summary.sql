SELECT order_id, line_count, worth AS market_amount, points, status, bank_order_id, bank_order_date
FROM whole_orders
