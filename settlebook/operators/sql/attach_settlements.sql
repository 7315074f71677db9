SELECT doc_no, period, kind, amount
FROM (SELECT order_id, period, kind, sum(amount) AS amount
      FROM settlements JOIN referenced USING (bank_order_id) GROUP BY ALL)
JOIN kept USING (order_id) WHERE amount <> 0
