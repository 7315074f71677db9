WITH unlinked AS (
    SELECT doc_no, whole_amount, CAST(written_at AS DATE) AS written_on
    FROM kept ANTI JOIN whole_orders USING (order_id)
), by_number AS (
    SELECT doc_no, min(order_id) AS order_id, count(DISTINCT order_id) AS candidates
    FROM unlinked JOIN order_lines ON partner_order_id = doc_no AND order_id IS NOT NULL GROUP BY doc_no
), by_amount AS (
    SELECT doc_no, first(order_id ORDER BY order_date DESC, order_id) AS order_id, count(*) AS candidates
    FROM unlinked JOIN whole_orders
      ON whole_amount = CASE WHEN abs(worth) % 2 = 0.5 THEN trunc(worth) ELSE round(worth) END
    WHERE whole_amount <> 0 AND written_on - order_date BETWEEN 0 AND 7 GROUP BY doc_no
)
SELECT doc_no,
       CASE WHEN by_number.candidates > 0 THEN 'number' WHEN by_amount.candidates > 0 THEN 'amount'
            ELSE 'none' END AS method,
       coalesce(by_number.order_id, by_amount.order_id) AS suggested_order_id,
       coalesce(by_number.candidates, by_amount.candidates, 0) AS candidates
FROM unlinked LEFT JOIN by_number USING (doc_no) LEFT JOIN by_amount USING (doc_no)
