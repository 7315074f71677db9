SELECT bank_order_id, count(*) AS line_count, count(*) - count(bank_day) AS undated_lines,
       count(DISTINCT bank_day) AS distinct_dates, min(bank_day) AS earliest_date,
       max(bank_day) AS latest_date, paid_on,
       list_unique(list_append(list(last_day(bank_day)), last_day(paid_on))) > 1 AS period_at_risk
FROM order_lines LEFT JOIN bank_dates USING (bank_order_date) LEFT JOIN bank_orders USING (bank_order_id)
WHERE bank_order_id IS NOT NULL
GROUP BY bank_order_id, paid_on
HAVING undated_lines > 0 OR distinct_dates > 1 OR bool_or(bank_day <> paid_on) OR paid_on IS NULL
