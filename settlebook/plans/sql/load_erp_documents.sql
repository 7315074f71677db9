SELECT seq,
       CASE WHEN doc_no IS NULL THEN 'unnumbered'
            WHEN seq > min(seq) OVER (PARTITION BY doc_no) THEN 'repeated'
            WHEN written_at IS NULL THEN 'undated'
            ELSE 'loaded' END AS outcome,
       doc_no, written_at AS doc_ts, CAST(month(written_at) AS INTEGER) AS report_month, order_id,
       whole_amount AS erp_amount, author
FROM exported
