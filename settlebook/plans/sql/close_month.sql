WITH counted AS (
    SELECT * FROM january_payouts WHERE bank_order_id IN (SELECT bank_order_id FROM settlements)
), paid AS (
    SELECT order_id, sum(amount) AS settled
    FROM settlements JOIN counted USING (bank_order_id) GROUP BY order_id
), saved AS (
    SELECT doc_no, sum(amount) AS carried FROM sheet_cells
    WHERE kind = 'points' OR period NOT IN (SELECT period FROM counted) GROUP BY doc_no
), authored AS (
    SELECT * FROM january_documents LEFT JOIN authors USING (author)
)
SELECT doc_no, authored.order_id, market_amount,
       CASE WHEN author_role = 'integration'
                 AND authored.order_id IN (SELECT order_id FROM authored WHERE author_role = 'manager')
            THEN 'cancelled' ELSE status END AS status,
       coalesce(settled, 0) + coalesce(carried, 0)
           + coalesce(CASE WHEN strftime(written_at, '%Y-%m') = '2025-01' THEN points END, 0) AS total,
       CASE sign(total - market_amount)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown'
       END AS verdict,
       comment_text
FROM authored LEFT JOIN paid USING (order_id) LEFT JOIN saved USING (doc_no)
