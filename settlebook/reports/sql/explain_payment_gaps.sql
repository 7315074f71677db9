WITH returned AS (
    SELECT order_id, sum(amount) FILTER (amount < 0) AS taken, sum(amount) FILTER (amount > 0) AS given
    FROM settlements WHERE kind = 'return' GROUP BY order_id
)
SELECT order_id, worth AS due, -shortfall AS accrual_gap, coalesce(taken, 0) AS refunds,
       coalesce(given, 0) AS compensations, points + settled - worth AS gap,
       CASE WHEN shortfall = 0 THEN 'returns_only'
            WHEN accrual_rows = 0 THEN 'never_accrued'
            WHEN shortfall > 0 THEN 'short_accrual'
            ELSE 'excess_accrual' END AS cause
FROM paid_orders LEFT JOIN returned USING (order_id) WHERE gap <> 0
