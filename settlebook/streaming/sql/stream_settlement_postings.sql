SELECT order_id, CAST(date_trunc('month', paid_on) - INTERVAL 1 MONTH AS DATE) AS period, kind,
       coalesce(sum(amount), 0) AS amount, count(*) AS transactions, max(landed_at) AS last_landed_at
FROM settlements LEFT JOIN bank_orders USING (bank_order_id) WHERE order_id IS NOT NULL GROUP BY ALL
