SELECT seq, doc_no, saved.order_id,
       coalesce(worth, saved.market_amount) AS market_amount,
       coalesce(recent.status, saved.status) AS status,
       worth IS NOT NULL AND worth IS DISTINCT FROM saved.market_amount AS amount_changed,
       recent.status IS NOT NULL AND recent.status IS DISTINCT FROM saved.status AS status_changed
FROM saved_ledger AS saved
LEFT JOIN window_orders AS recent ON recent.order_id = saved.order_id AND closing_month = DATE '2025-01-01'
WHERE doc_no IS NOT NULL
