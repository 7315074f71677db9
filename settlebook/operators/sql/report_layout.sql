WITH cleaned AS (
    SELECT doc_no,
           max(amount) FILTER (cell_name = 'accrual_2024_09') AS accrual_2024_09,
           max(amount) FILTER (cell_name = 'return_2024_09') AS return_2024_09,
           max(amount) FILTER (cell_name = 'points_2024_09') AS points_2024_09,
           max(amount) FILTER (cell_name = 'accrual_2024_10') AS accrual_2024_10,
           max(amount) FILTER (cell_name = 'return_2024_10') AS return_2024_10,
           max(amount) FILTER (cell_name = 'points_2024_10') AS points_2024_10,
           max(amount) FILTER (cell_name = 'accrual_2024_11') AS accrual_2024_11,
           max(amount) FILTER (cell_name = 'return_2024_11') AS return_2024_11,
           max(amount) FILTER (cell_name = 'points_2024_11') AS points_2024_11,
           max(amount) FILTER (cell_name = 'accrual_2024_12') AS accrual_2024_12,
           max(amount) FILTER (cell_name = 'return_2024_12') AS return_2024_12,
           max(amount) FILTER (cell_name = 'points_2024_12') AS points_2024_12,
           sum(amount) AS total
    FROM sheet_cells GROUP BY doc_no
)
SELECT doc_no, doc_ts, coalesce(report_month, 0) AS report_month, coalesce(order_id, 0) AS order_id,
       coalesce(erp_amount, 0) AS erp_amount, coalesce(sheet.market_amount, 0) AS market_amount,
       coalesce(status, '0') AS status, cleaned.* EXCLUDE (doc_no),
       CASE sign(total - sheet.market_amount)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
       END AS verdict,
       comment_text
FROM sheet JOIN cleaned USING (doc_no)
