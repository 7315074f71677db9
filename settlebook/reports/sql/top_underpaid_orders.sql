SELECT order_id, order_month, campaign_id,
       CAST(row_number() OVER (PARTITION BY order_month, campaign_id ORDER BY shortfall DESC, order_id)
            AS INTEGER) AS place,
       shortfall, doc_no
FROM paid_orders
LEFT JOIN (SELECT order_id, first(doc_no ORDER BY seq) AS doc_no
           FROM erp_docs WHERE doc_no IS NOT NULL GROUP BY order_id) USING (order_id)
WHERE shortfall > 0 QUALIFY place <= 20
