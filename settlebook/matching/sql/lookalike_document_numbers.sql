SELECT doc_no, order_id, first_value(doc_no) OVER alike AS original_doc_no,
       first_value(order_id) OVER alike AS original_order_id
FROM kept
WINDOW alike AS (
    PARTITION BY nfc_normalize(lower(regexp_replace(doc_no, '[\p{Z}\p{Cc}\p{Cf}]', '', 'g')))
    ORDER BY seq)
QUALIFY doc_no <> original_doc_no
