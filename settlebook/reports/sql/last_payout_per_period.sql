WITH ranked AS (
    SELECT *, first_seq = max(first_seq) OVER (PARTITION BY period) AS survives
    FROM referenced
    LEFT JOIN (SELECT bank_order_id, sum(amount) AS net
               FROM settlements WHERE order_id IS NOT NULL GROUP BY ALL) USING (bank_order_id)
)
SELECT period, max(bank_order_id) FILTER (survives) AS bank_order_id,
       coalesce(sum(net) FILTER (survives), 0) AS kept_amount,
       count(*) FILTER (NOT survives) AS erased_payouts,
       coalesce(sum(net) FILTER (NOT survives), 0) AS erased_amount
FROM ranked GROUP BY period
