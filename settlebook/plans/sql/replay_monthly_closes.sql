-- A period's final postings are those of the last close that met a payout of that period.
WITH first_rows AS (
    SELECT * FROM exported WHERE doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY export_month, seq) = 1
), states AS (
    SELECT closed, doc_no, d.order_id, export_month, seq, written_at,
           last_value(worth IGNORE NULLS) OVER so_far AS market_amount,
           last_value(points IGNORE NULLS) OVER so_far AS points,
           last_value(bank_order_id IGNORE NULLS) OVER so_far AS bank_order_id,
           last_value(bank_order_date IGNORE NULLS) OVER so_far AS bank_order_date
    FROM first_rows AS d
    JOIN (SELECT DISTINCT export_month AS closed FROM erp_docs) ON closed >= export_month
    LEFT JOIN window_orders AS o ON o.order_id = d.order_id AND closing_month = closed
    WINDOW so_far AS (PARTITION BY doc_no ORDER BY closed)
), mentions AS (
    SELECT closed, export_month, seq, bank_order_id, bank_order_date FROM states
    UNION ALL
    SELECT export_month, export_month, seq, bank_order_id, bank_order_date
    FROM exported JOIN window_orders AS o ON o.order_id = exported.order_id AND closing_month = export_month
    WHERE doc_no IS NOT NULL
), counted AS (
    SELECT closed, bank_order_id, period
    FROM (SELECT * FROM mentions WHERE bank_order_id IN (SELECT bank_order_id FROM settlements)
          QUALIFY row_number() OVER (PARTITION BY closed, bank_order_id ORDER BY export_month, seq) = 1)
    JOIN bank_dates USING (bank_order_date)
    QUALIFY closed = max(closed) OVER (PARTITION BY period)
), posted AS (
    SELECT doc_no, amount
    FROM (SELECT order_id, closed, sum(amount) AS amount
          FROM settlements JOIN counted USING (bank_order_id) GROUP BY ALL)
    JOIN first_rows USING (order_id) WHERE export_month <= closed
    UNION ALL
    SELECT doc_no, points FROM states WHERE date_trunc('month', written_at) = closed
)
SELECT doc_no, order_id, market_amount, coalesce(amount, 0) AS total,
       CASE sign(total - market_amount)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
       END AS verdict
FROM states LEFT JOIN (SELECT doc_no, sum(amount) AS amount FROM posted GROUP BY doc_no) USING (doc_no)
WHERE closed = (SELECT max(export_month) FROM erp_docs)
