WITH pulled AS (
    SELECT order_id, pulled_on, coalesce(sum(qty * CAST(price AS DECIMAL(28,2))), 0) AS market_amount,
           coalesce(sum(points), 0) AS points,
           first(status ORDER BY seq) FILTER (status IS NOT NULL) AS status
    FROM order_pulls WHERE order_id IS NOT NULL GROUP BY order_id, pulled_on
), changed AS (
    SELECT * FROM pulled
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY pulled_on)
    QUALIFY market_amount IS DISTINCT FROM lag(market_amount) OVER in_turn
         OR points IS DISTINCT FROM lag(points) OVER in_turn
         OR status IS DISTINCT FROM lag(status) OVER in_turn
)
SELECT order_id, CAST(row_number() OVER in_turn AS INTEGER) AS version_no, pulled_on AS valid_from,
       lead(pulled_on) OVER in_turn AS valid_to, market_amount, points, status,
       market_amount - lag(market_amount) OVER in_turn AS amount_change
FROM changed
WINDOW in_turn AS (PARTITION BY order_id ORDER BY pulled_on)
