SELECT doc_no, seq, written_at AS doc_ts, order_id, whole_amount AS erp_amount, times_seen,
       doc_no IN (SELECT doc_no FROM superseded) AS cancelled
FROM kept JOIN (SELECT doc_no, count(*) AS times_seen FROM erp_docs GROUP BY doc_no) USING (doc_no)
