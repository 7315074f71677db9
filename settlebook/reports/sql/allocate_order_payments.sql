WITH claims AS (
    SELECT doc_no, order_id, seq, coalesce(points, 0) + coalesce(settled, 0) AS money,
           CASE WHEN doc_no IN (SELECT doc_no FROM superseded) THEN 0
                ELSE greatest(erp_amount, 0) END AS claim
    FROM kept LEFT JOIN whole_orders USING (order_id)
    LEFT JOIN (SELECT order_id, sum(amount) AS settled FROM settlements GROUP BY ALL) USING (order_id)
    WHERE order_id IS NOT NULL
), shared AS (
    SELECT *, greatest(least(claim, money - sum(claim) OVER (PARTITION BY order_id ORDER BY seq) + claim), 0)
                  AS allocated
    FROM claims
)
SELECT doc_no, order_id, claim, allocated, claim - allocated AS unpaid,
       CASE WHEN seq = max(seq) OVER whole THEN money - sum(allocated) OVER whole ELSE 0 END AS remainder
FROM shared WINDOW whole AS (PARTITION BY order_id)
