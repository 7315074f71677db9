WITH traced AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'none'
                   WHEN order_id IN (SELECT order_id FROM kept) THEN 'document'
                   WHEN order_id IN (SELECT order_id FROM order_lines) THEN 'order'
                   ELSE 'unknown' END AS reaches
    FROM settlements
)
SELECT bank_order_id, paid_on, count(reaches) AS transactions,
       coalesce(sum(amount) FILTER (reaches = 'document'), 0) AS documented_amount,
       coalesce(sum(amount) FILTER (reaches = 'order'), 0) AS undocumented_amount,
       coalesce(sum(amount) FILTER (reaches = 'unknown'), 0) AS unknown_order_amount,
       coalesce(sum(amount) FILTER (reaches = 'none'), 0) AS no_order_amount,
       coalesce(sum(amount), 0) AS net_amount
FROM traced FULL JOIN bank_orders USING (bank_order_id) GROUP BY ALL
