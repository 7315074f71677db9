SELECT doc_no, period, kind, amount AS saved_amount, coalesce(reported, 0) AS reported_amount,
       reported_amount - amount AS difference,
       CASE WHEN amount = 0 THEN 'added' WHEN reported_amount = 0 THEN 'cleared' ELSE 'amended' END
           AS finding
FROM sheet_cells
LEFT JOIN (SELECT order_id, period, kind, sum(amount) AS reported FROM listed GROUP BY ALL)
    USING (order_id, period, kind)
WHERE kind <> 'points' AND period IN (SELECT period FROM listed) AND difference <> 0
