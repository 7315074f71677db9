SELECT erp_docs.order_id, seq, doc_no, line_count, worth AS market_amount, points, status,
       bank_order_id, bank_order_date
FROM erp_docs LEFT JOIN whole_orders USING (order_id) WHERE doc_no IS NOT NULL
