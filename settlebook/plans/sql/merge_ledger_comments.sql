WITH comments AS (
    SELECT doc_no, first(comment_text ORDER BY seq) AS written
    FROM edited_ledger WHERE comment_text <> '' GROUP BY doc_no
)
SELECT doc_no, order_id, coalesce(written, sheet.comment_text) AS comment_text
FROM sheet LEFT JOIN comments USING (doc_no)
WHERE coalesce(written, sheet.comment_text) IS NOT NULL
