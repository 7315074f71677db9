SELECT doc_no, kept.order_id, author,
       CASE WHEN kept.order_id IS NOT NULL
            THEN count(*) FILTER (author_role = 'manager') OVER (PARTITION BY kept.order_id)
       END AS manager_docs,
       CASE WHEN doc_no IN (SELECT doc_no FROM superseded) THEN 'cancelled' ELSE status END AS status
FROM kept LEFT JOIN whole_orders USING (order_id)
