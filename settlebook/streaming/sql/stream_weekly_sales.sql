SELECT window_start, campaign_id, count(*) AS line_count,
       coalesce(sum(qty * CAST(price AS DECIMAL(28,2))), 0) AS sold,
       coalesce(sum(qty * CAST(price AS DECIMAL(28,2))) FILTER (bank_order_id IS NOT NULL), 0) AS refunded
FROM (SELECT *, order_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM order_lines)
WHERE order_date IS NOT NULL GROUP BY ALL
