WITH cohorts AS (
    SELECT DISTINCT order_month,
           CAST(date_diff('month', order_month, DATE '2025-12-01') AS INTEGER) AS age_months
    FROM whole_orders WHERE order_month <= DATE '2025-12-01'
), payments AS (
    SELECT order_month, greatest(date_diff('month', order_month, paid_on), 0) AS paid_at_age, amount
    FROM listed JOIN whole_orders USING (order_id) WHERE paid_on <= DATE '2025-12-31'
), triangle AS (
    SELECT order_month, age_months, age,
           coalesce(sum(amount) FILTER (paid_at_age <= age), 0) AS collected,
           coalesce(sum(amount) FILTER (paid_at_age <= age + 1), 0) AS collected_next
    FROM (SELECT *, unnest(generate_series(0, age_months)) AS age FROM cohorts)
    LEFT JOIN payments USING (order_month) GROUP BY ALL
), factors AS (
    SELECT age AS factor_age, coalesce(sum(collected_next) / nullif(sum(collected), 0), 1) AS factor
    FROM triangle WHERE age_months > age GROUP BY age
)
SELECT order_month AS cohort_month, age_months, collected,
       CAST(collected AS DOUBLE) * coalesce(product(factor), 1) AS expected_total
FROM triangle LEFT JOIN factors ON factor_age >= age_months
WHERE age = age_months GROUP BY order_month, age_months, collected
