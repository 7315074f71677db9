SELECT source_table, rule, rows_checked, rows_failed FROM (UNPIVOT (
    SELECT 'erp_docs' AS source_table, count(*) AS rows_checked,
           count(*) - count(doc_no) AS no_number,
           count(doc_no) - count(DISTINCT doc_no) AS repeated_number,
           count(*) - count(written_at) AS bad_time,
           count(*) - count(order_id) AS no_order,
           count(*) - count(author_role) AS unknown_author
    FROM exported LEFT JOIN authors USING (author)
    UNION ALL BY NAME
    SELECT 'order_lines' AS source_table, count(*) AS rows_checked,
           count(*) - count(order_id) AS no_order,
           count(*) FILTER (qty IS NULL OR price IS NULL) AS no_amount,
           count(order_lines.bank_order_date) - count(bank_day) AS bad_bank_date,
           count(*) FILTER ((bank_order_id IS NULL) <> (order_lines.bank_order_date IS NULL))
               AS half_reference,
           count(*) - count(in_scope) AS unknown_campaign
    FROM order_lines LEFT JOIN bank_dates USING (bank_order_date) LEFT JOIN campaigns USING (campaign_id)
    UNION ALL BY NAME
    SELECT 'settlements' AS source_table, count(*) AS rows_checked,
           count(*) - count(order_id) AS no_order,
           count(*) - count(amount) AS no_amount,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM settlements)) AS repeated_row,
           count(*) - count(paid_on) AS unknown_bank_order
    FROM settlements LEFT JOIN bank_orders USING (bank_order_id)
) ON COLUMNS(* EXCLUDE (source_table, rows_checked)) INTO NAME rule VALUE rows_failed)
