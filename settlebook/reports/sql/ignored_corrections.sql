WITH fields AS (
    SELECT * FROM (SELECT seq, doc_no, doc_ts, CAST(order_id AS VARCHAR) AS order_id,
                          CAST(erp_amount AS VARCHAR) AS erp_amount, author FROM erp_docs)
    UNPIVOT INCLUDE NULLS (content FOR field IN (doc_ts, order_id, erp_amount, author))
)
SELECT later.seq, field, doc_no, earliest.seq AS kept_seq, earliest.content AS kept_value,
       later.content AS ignored_value
FROM (SELECT * FROM fields SEMI JOIN kept USING (seq)) AS earliest
JOIN fields AS later USING (doc_no, field)
WHERE earliest.content IS DISTINCT FROM later.content
