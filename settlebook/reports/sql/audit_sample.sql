WITH weighed AS (
    SELECT doc_no, order_id, coalesce(abs(erp_amount), 0) AS weight,
           sum(coalesce(abs(erp_amount), 0)) OVER (ORDER BY seq) AS running_total
    FROM kept
), selection AS (
    SELECT unnest(generate_series(250000, CAST(floor(sum(weight)) AS BIGINT), 500000)) AS point
    FROM weighed
)
SELECT weighed.*, count(*) AS hits
FROM weighed JOIN selection ON point > running_total - weight AND point <= running_total GROUP BY ALL
