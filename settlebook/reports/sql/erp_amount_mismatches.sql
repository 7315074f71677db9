SELECT doc_no, order_id, whole_amount AS erp_amount, worth AS market_amount,
       CAST(whole_amount - CASE WHEN abs(worth) % 2 = 0.5 THEN trunc(worth) ELSE round(worth) END
            AS DECIMAL(38,2)) AS difference,
       CASE sign(difference) WHEN 1 THEN 'erp_higher' WHEN -1 THEN 'erp_lower' ELSE 'erp_missing' END
           AS finding
FROM kept JOIN whole_orders USING (order_id) WHERE difference IS DISTINCT FROM 0
