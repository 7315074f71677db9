-- Each number hands the lowest seq it has heard of to its neighbours, until nothing changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT doc_no, order_id FROM erp_docs WHERE doc_no IS NOT NULL
), heard (doc_no, cluster_id) USING KEY (doc_no) AS (
    SELECT doc_no, seq FROM kept
    UNION ALL
    SELECT links.doc_no, min(offered)
    FROM (SELECT order_id, min(cluster_id) AS offered FROM heard JOIN links USING (doc_no) GROUP BY ALL)
    JOIN links USING (order_id)
    JOIN recurring.heard AS known ON known.doc_no = links.doc_no
    WHERE offered < known.cluster_id GROUP BY links.doc_no
), sizes AS (
    SELECT cluster_id, count(DISTINCT doc_no) AS document_count, count(DISTINCT order_id) AS order_count
    FROM heard JOIN links USING (doc_no) GROUP BY cluster_id
)
SELECT * FROM heard JOIN sizes USING (cluster_id)
