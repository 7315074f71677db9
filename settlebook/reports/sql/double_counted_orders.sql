WITH shared AS (
    SELECT order_id, first(doc_no ORDER BY seq) AS first_doc_no, count(*) AS document_count,
           count(*) FILTER (doc_no IN (SELECT doc_no FROM superseded)) AS cancelled_count
    FROM kept WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
)
SELECT shared.*, coalesce(net, 0) AS settled,
       CAST(settled * (document_count - 1) AS DECIMAL(38,2)) AS overstated,
       document_count - cancelled_count >= 2 AS still_doubled
FROM shared LEFT JOIN (SELECT order_id, sum(amount) AS net FROM settlements GROUP BY ALL) USING (order_id)
