SELECT campaign_id, order_month, count(*) AS order_count,
       sum(x * CAST(accrued AS DOUBLE)) / sum(x * x) AS rate, sum(shortfall) AS deducted
FROM (SELECT *, CAST(worth - points AS DOUBLE) AS x FROM paid_orders)
WHERE x > 0 AND accrual_rows > 0 GROUP BY ALL
