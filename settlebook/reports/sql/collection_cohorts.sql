WITH aged AS (
    SELECT order_month, CAST(greatest(date_diff('month', order_month, paid_on), 0) AS INTEGER) AS age_months,
           coalesce(sum(amount), 0) AS accrued
    FROM listed JOIN whole_orders USING (order_id) WHERE kind = 'accrual' GROUP BY ALL
), dues AS (
    SELECT order_month, sum(worth - points) AS cohort_due FROM whole_orders GROUP BY order_month
)
SELECT order_month AS cohort_month, age_months, cohort_due, accrued,
       sum(accrued) OVER (PARTITION BY order_month ORDER BY age_months) AS cumulative,
       CAST(cumulative AS DOUBLE) / CAST(nullif(cohort_due, 0) AS DOUBLE) AS collected_share
FROM aged JOIN dues USING (order_month)
