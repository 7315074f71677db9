SELECT doc_no, seq, written_at AS doc_ts, order_id, whole_amount AS erp_amount, author,
       CAST(month(written_at) AS INTEGER) AS report_month
FROM kept
