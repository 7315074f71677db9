WITH sides AS (
    SELECT 'old' AS side, * FROM sheet UNION ALL BY NAME SELECT 'new' AS side, * FROM returned_sheet
), side_cells AS (
    SELECT 'old' AS side, * FROM sheet_cells UNION ALL BY NAME SELECT 'new' AS side, * FROM returned_cells
), judged AS (
    SELECT side, doc_no, total,
           CASE sign(total - market_amount)
               WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
           END AS verdict
    FROM sides JOIN (SELECT side, doc_no, sum(amount) AS total FROM side_cells GROUP BY ALL) USING (side, doc_no)
), paired AS (
    SELECT doc_no, max(verdict) FILTER (side = 'old') AS old_verdict,
           max(verdict) FILTER (side = 'new') AS new_verdict,
           sum(if(side = 'new', total, -total)) AS row_change
    FROM judged GROUP BY doc_no
), fields AS (
    SELECT side, doc_no, cell_name AS field, CAST(amount AS VARCHAR) AS shown, amount FROM side_cells
    UNION ALL
    SELECT side, doc_no, field, shown, 0
    FROM (SELECT side, doc_no, status, nullif(comment_text, '') AS comment_text,
                 CAST(COLUMNS('^(doc_ts|report_month|order_id|erp_amount|market_amount)$') AS VARCHAR)
          FROM sides)
    UNPIVOT INCLUDE NULLS (shown FOR field IN (COLUMNS(* EXCLUDE (side, doc_no))))
)
SELECT doc_no, field, a.shown AS old_value, b.shown AS new_value,
       CAST(b.amount - a.amount AS DECIMAL(38,2)) AS total_change, old_verdict, new_verdict
FROM fields AS a JOIN fields AS b USING (doc_no, field) JOIN paired USING (doc_no)
WHERE a.side = 'old' AND b.side = 'new' AND a.shown IS DISTINCT FROM b.shown
UNION ALL
SELECT doc_no, if(old_verdict IS NULL, 'row_added', 'row_deleted'), NULL, NULL, row_change, old_verdict, new_verdict
FROM paired WHERE old_verdict IS NULL OR new_verdict IS NULL
