WITH recent_orders AS (
    SELECT order_id, sum(points) AS points,
           first(bank_order_id ORDER BY seq) FILTER (bank_order_id IS NOT NULL) AS bank_order_id,
           first(bank_order_date ORDER BY seq) FILTER (bank_order_date IS NOT NULL) AS bank_order_date
    FROM order_lines JOIN campaigns USING (campaign_id)
    WHERE in_scope AND order_date BETWEEN DATE '2025-03-30' AND DATE '2025-06-30' GROUP BY order_id
), april_rows AS (
    SELECT * FROM exported LEFT JOIN recent_orders USING (order_id)
    WHERE export_month = DATE '2025-04-01' AND doc_no IS NOT NULL
), april_documents AS (
    SELECT * FROM april_rows QUALIFY row_number() OVER (PARTITION BY doc_no ORDER BY seq) = 1
), counted AS (
    SELECT bank_order_id, period
    FROM (SELECT * FROM april_rows QUALIFY row_number() OVER (PARTITION BY bank_order_id ORDER BY seq) = 1)
    JOIN bank_dates USING (bank_order_date)
)
SELECT doc_no, period, kind, amount
FROM (SELECT order_id, period, kind, sum(amount) AS amount
      FROM settlements JOIN counted USING (bank_order_id) GROUP BY ALL)
JOIN april_documents USING (order_id) WHERE amount <> 0
UNION ALL
SELECT doc_no, DATE '2025-04-01', 'points', points
FROM april_documents WHERE strftime(written_at, '%Y-%m') = '2025-04' AND points <> 0
