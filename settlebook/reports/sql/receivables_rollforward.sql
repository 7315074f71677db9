WITH monthly AS (
    SELECT campaign_id, period, sum(sold) AS sold, sum(spent) AS points, sum(accrued) AS accrued,
           sum(returned) AS returned
    FROM (SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS period,
                 qty * CAST(price AS DECIMAL(28,2)) AS sold, points AS spent
          FROM order_lines WHERE order_date IS NOT NULL
          UNION ALL BY NAME
          SELECT order_id, period, amount AS accrued FROM listed WHERE kind = 'accrual'
          UNION ALL BY NAME
          SELECT order_id, period, amount AS returned FROM listed WHERE kind = 'return')
    JOIN whole_orders USING (order_id) WHERE campaign_id IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT campaign_id,
           CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
    FROM monthly GROUP BY campaign_id
), filled AS (
    SELECT campaign_id, period, coalesce(sold, 0) AS sold, coalesce(points, 0) AS points,
           coalesce(accrued, 0) AS accrued, coalesce(returned, 0) AS returned
    FROM calendar LEFT JOIN monthly USING (campaign_id, period)
), closed AS (
    SELECT *, sum(sold - points - accrued - returned) OVER (PARTITION BY campaign_id ORDER BY period)
                  AS closing_balance
    FROM filled
)
SELECT campaign_id, period,
       lag(closing_balance, 1, 0) OVER (PARTITION BY campaign_id ORDER BY period) AS opening_balance,
       sold, points, accrued, returned, closing_balance
FROM closed
