SELECT order_id, max(pulled_on) AS last_pulled_on, count(DISTINCT pulled_on) AS pull_count,
       coalesce(sum(qty * CAST(price AS DECIMAL(28,2))) FILTER (is_latest), 0) AS market_amount,
       coalesce(sum(points) FILTER (is_latest), 0) AS points,
       first(status ORDER BY pulled_on DESC, seq) FILTER (status IS NOT NULL) AS status,
       first(bank_order_id ORDER BY pulled_on DESC, seq) FILTER (bank_order_id IS NOT NULL)
           AS bank_order_id
FROM (SELECT *, pulled_on = max(pulled_on) OVER (PARTITION BY order_id) AS is_latest FROM order_pulls)
WHERE order_id IS NOT NULL GROUP BY order_id
