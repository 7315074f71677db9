WITH posted AS (
    SELECT doc_no, kind || strftime(period, ' %Y-%m') AS cell, amount
    FROM kept JOIN listed_sums USING (order_id)
    UNION ALL
    SELECT doc_no, strftime(written_at, 'points %Y-%m'), points
    FROM kept JOIN whole_orders USING (order_id) WHERE written_at IS NOT NULL
)
SELECT doc_no,
       coalesce(sum(amount) FILTER (cell = 'accrual 2025-04'), 0) AS accrual_2025_04,
       coalesce(sum(amount) FILTER (cell = 'return 2025-04'), 0) AS return_2025_04,
       coalesce(sum(amount) FILTER (cell = 'points 2025-04'), 0) AS points_2025_04,
       coalesce(sum(amount) FILTER (cell = 'accrual 2025-05'), 0) AS accrual_2025_05,
       coalesce(sum(amount) FILTER (cell = 'return 2025-05'), 0) AS return_2025_05,
       coalesce(sum(amount) FILTER (cell = 'points 2025-05'), 0) AS points_2025_05,
       coalesce(sum(amount) FILTER (cell = 'accrual 2025-06'), 0) AS accrual_2025_06,
       coalesce(sum(amount) FILTER (cell = 'return 2025-06'), 0) AS return_2025_06,
       coalesce(sum(amount) FILTER (cell = 'points 2025-06'), 0) AS points_2025_06,
       coalesce(sum(amount) FILTER (right(cell, 7) NOT BETWEEN '2025-04' AND '2025-06'), 0)
           AS other_periods,
       coalesce(sum(amount), 0) AS total
FROM kept LEFT JOIN posted USING (doc_no) GROUP BY doc_no
