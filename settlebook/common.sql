-- Tables that the plain SQL statements share.
WITH exported AS (
    -- Every exported row with its time parsed.
    SELECT *,
           CASE WHEN regexp_full_match(doc_ts, '\d\d?\.\d\d?\.\d{4} (2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d')
                     AND doc_ts NOT LIKE '%.0000 %'
                THEN try_strptime(doc_ts, '%d.%m.%Y %H:%M:%S') END AS written_at,
           CAST(CASE WHEN abs(erp_amount) % 2 = 0.5 THEN trunc(erp_amount) ELSE round(erp_amount) END
                AS DECIMAL(18,2)) AS whole_amount
    FROM erp_docs
), kept AS (
    -- The first version of each document, with its author's role.
    SELECT exported.*, author_role
    FROM exported LEFT JOIN authors USING (author)
    WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY seq) = 1
), superseded AS (
    SELECT doc_no FROM kept
    WHERE author_role = 'integration'
      AND order_id IN (SELECT order_id FROM kept WHERE author_role = 'manager')
), bank_dates AS (
    -- Each valid bank date text with its day and the period it settles.
    SELECT *, CAST(date_trunc('month', bank_day) - INTERVAL 1 MONTH AS DATE) AS period
    FROM (SELECT DISTINCT bank_order_date,
                 CAST(try_strptime(bank_order_date, '%d.%m.%Y') AS DATE) AS bank_day
          FROM order_lines
          WHERE regexp_full_match(bank_order_date, '\d\d?\.\d\d?\.\d{4}')
            AND bank_order_date NOT LIKE '%.0000')
    WHERE bank_day IS NOT NULL
), whole_orders AS (
    SELECT order_id,
           count(*) AS line_count,
           coalesce(sum(qty * CAST(price AS DECIMAL(28,2))), 0) AS worth,
           coalesce(sum(points), 0) AS points,
           first(status ORDER BY seq) FILTER (status IS NOT NULL) AS status,
           first(bank_order_id ORDER BY seq) FILTER (bank_order_id IS NOT NULL) AS bank_order_id,
           first(bank_order_date ORDER BY seq) FILTER (bank_order_date IS NOT NULL) AS bank_order_date,
           first(campaign_id ORDER BY seq) FILTER (campaign_id IS NOT NULL) AS campaign_id,
           min(order_date) AS order_date,
           CAST(date_trunc('month', min(order_date)) AS DATE) AS order_month
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
), listed AS (
    -- The transactions of payouts on the bank's list.
    SELECT *, CAST(date_trunc('month', paid_on) - INTERVAL 1 MONTH AS DATE) AS period
    FROM settlements JOIN bank_orders USING (bank_order_id)
), listed_sums AS (
    SELECT order_id, period, kind, sum(amount) AS amount FROM listed GROUP BY ALL
), paid_orders AS (
    SELECT whole_orders.*,
           coalesce(accrual_rows, 0) AS accrual_rows,
           coalesce(accrued, 0) AS accrued,
           coalesce(settled, 0) AS settled,
           worth - points - coalesce(accrued, 0) AS shortfall
    FROM whole_orders LEFT JOIN (
        SELECT order_id, count(*) FILTER (kind = 'accrual') AS accrual_rows,
               sum(amount) FILTER (kind = 'accrual') AS accrued, sum(amount) AS settled
        FROM settlements GROUP BY order_id) USING (order_id)
), referenced AS (
    -- The validly dated payouts that exported rows lead to.
    SELECT * FROM (
        SELECT bank_order_id, bank_order_date, seq AS first_seq,
               count(*) OVER (PARTITION BY bank_order_id) AS document_rows
        FROM erp_docs JOIN whole_orders USING (order_id)
        WHERE doc_no IS NOT NULL AND bank_order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY bank_order_id ORDER BY seq) = 1)
    JOIN bank_dates USING (bank_order_date)
), sheet AS (
    SELECT * FROM saved_ledger WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY seq) = 1
), sheet_cells AS (
    -- Every period cell of the sheet's kept rows, 0 where it holds no number.
    SELECT doc_no, order_id, cell_name,
           split_part(cell_name, '_', 1) AS kind,
           CAST(strptime(right(cell_name, 7), '%Y_%m') AS DATE) AS period,
           coalesce(CASE WHEN regexp_full_match(cell, ' *[+-]?\d+(\.\d+)? *')
                         THEN TRY_CAST(cell AS DECIMAL(18,2)) END, 0) AS amount
    FROM sheet
    UNPIVOT INCLUDE NULLS (cell FOR cell_name IN (COLUMNS('^(accrual|return|points)_\d{4}_\d\d$')))
), returned_sheet AS (
    SELECT * FROM edited_ledger WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY seq) = 1
), returned_cells AS (
    SELECT doc_no, cell_name,
           split_part(cell_name, '_', 1) AS kind,
           CAST(strptime(right(cell_name, 7), '%Y_%m') AS DATE) AS period,
           coalesce(CASE WHEN regexp_full_match(cell, ' *[+-]?\d+(\.\d+)? *')
                         THEN TRY_CAST(cell AS DECIMAL(18,2)) END, 0) AS amount
    FROM returned_sheet
    UNPIVOT INCLUDE NULLS (cell FOR cell_name IN (COLUMNS('^(accrual|return|points)_\d{4}_\d\d$')))
), window_orders AS (
    -- Orders as the close of each month sees them, on the last day of the month after.
    SELECT closing_month, order_id,
           coalesce(sum(qty * CAST(price AS DECIMAL(28,2))), 0) AS worth,
           coalesce(sum(points), 0) AS points,
           first(status ORDER BY seq) FILTER (status IS NOT NULL) AS status,
           first(bank_order_id ORDER BY seq) FILTER (bank_order_id IS NOT NULL) AS bank_order_id,
           first(bank_order_date ORDER BY seq) FILTER (bank_order_date IS NOT NULL) AS bank_order_date
    FROM (SELECT closing_month, last_day(closing_month + INTERVAL 1 MONTH) AS run_date
          FROM (SELECT export_month AS closing_month FROM erp_docs
                UNION VALUES (DATE '2025-01-01'), (DATE '2025-02-01')))
    JOIN order_lines ON order_date BETWEEN run_date - INTERVAL 3 MONTH AND run_date
    JOIN campaigns USING (campaign_id)
    WHERE in_scope AND order_id IS NOT NULL
    GROUP BY closing_month, order_id
), january_rows AS (
    -- The numbered rows of the close of January 2025, in order and refreshed from their orders.
    SELECT row_number() OVER (ORDER BY is_new, seq) AS place, doc_no, lined_up.order_id, written_at,
           author, comment_text, coalesce(worth, market_amount) AS market_amount, points,
           coalesce(window_orders.status, lined_up.status) AS status, bank_order_id, bank_order_date
    FROM (SELECT false AS is_new, seq, doc_no, doc_ts AS written_at, order_id, market_amount, status,
                 comment_text
          FROM saved_ledger
          UNION ALL BY NAME
          SELECT true AS is_new, seq, doc_no, written_at, order_id, author
          FROM exported WHERE export_month = DATE '2025-01-01') AS lined_up
    LEFT JOIN window_orders
           ON window_orders.order_id = lined_up.order_id AND closing_month = DATE '2025-01-01'
    WHERE doc_no IS NOT NULL
), january_documents AS (
    SELECT * FROM january_rows QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY place) = 1
), january_payouts AS (
    SELECT bank_order_id, place, period
    FROM (SELECT * FROM january_rows WHERE bank_order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY bank_order_id ORDER BY place) = 1)
    JOIN bank_dates USING (bank_order_date)
)
