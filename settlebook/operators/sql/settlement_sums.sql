SELECT bank_order_id, order_id, period,
       coalesce(sum(amount) FILTER (kind = 'accrual'), 0) AS accrued,
       coalesce(sum(amount) FILTER (kind = 'return'), 0) AS returned,
       count(*) AS transactions
FROM listed WHERE order_id IS NOT NULL GROUP BY ALL
