WITH ordered AS (
    SELECT order_id, coalesce(sum(qty * CAST(price AS DECIMAL(28,2))), 0) - coalesce(sum(points), 0) AS due,
           CAST(DATE '2025-12-31' - min(order_date) AS INTEGER) AS age,
           first(campaign_id ORDER BY seq) FILTER (campaign_id IS NOT NULL) AS campaign_id
    FROM order_lines WHERE order_id IS NOT NULL AND order_date <= DATE '2025-12-31' GROUP BY order_id
), paid AS (
    SELECT order_id, sum(amount) AS accrued
    FROM listed WHERE kind = 'accrual' AND paid_on <= DATE '2025-12-31' GROUP BY order_id
)
SELECT campaign_id,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            ELSE '0-30' END AS age_band,
       count(*) AS order_count, sum(due - coalesce(accrued, 0)) AS open_amount, max(age) AS oldest_days
FROM ordered LEFT JOIN paid USING (order_id) WHERE due > coalesce(accrued, 0) GROUP BY ALL
