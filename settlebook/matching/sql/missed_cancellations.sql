WITH plain_names AS (
    SELECT author, nfc_normalize(lower(regexp_replace(author, '[\p{Z}\p{Cc}\p{Cf}]', '', 'g'))) AS plain
    FROM (SELECT author FROM erp_docs UNION SELECT author FROM authors)
), likened AS (
    SELECT kept.*, like_role
    FROM kept JOIN plain_names USING (author)
    JOIN (SELECT DISTINCT plain, author_role AS like_role
          FROM authors JOIN plain_names USING (author)) USING (plain)
), reentered AS (
    SELECT order_id, first(doc_no ORDER BY seq) AS manager_doc_no,
           bool_or(author_role = 'manager') AS has_exact_name
    FROM likened WHERE like_role = 'manager' GROUP BY order_id
)
SELECT doc_no, order_id, manager_doc_no,
       CASE WHEN has_exact_name THEN 'integration' WHEN author_role = 'integration' THEN 'manager'
            ELSE 'both' END AS mistyped
FROM likened JOIN reentered USING (order_id) ANTI JOIN superseded USING (doc_no)
WHERE like_role = 'integration'
