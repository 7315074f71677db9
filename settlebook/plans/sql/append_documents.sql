WITH first_rows AS (
    SELECT * FROM (
        SELECT 'ledger' AS origin, seq, doc_no, doc_ts, report_month, order_id, erp_amount, comment_text
        FROM saved_ledger
        UNION ALL BY NAME
        SELECT 'export' AS origin, export_month, seq, doc_no, written_at AS doc_ts,
               CAST(month(written_at) AS INTEGER) AS report_month, order_id,
               whole_amount AS erp_amount, author
        FROM exported)
    WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY export_month NULLS FIRST, seq) = 1
)
SELECT doc_no, row_number() OVER (ORDER BY export_month NULLS FIRST, seq) AS row_no, origin, doc_ts,
       report_month, order_id, erp_amount, author, comment_text
FROM first_rows
