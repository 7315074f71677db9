SELECT bank_order_id,
       CASE WHEN bank_order_id IN (SELECT bank_order_id FROM whole_orders JOIN erp_docs USING (order_id)
                                   WHERE doc_no IS NOT NULL) THEN 'undated'
            WHEN bank_order_id IN (SELECT bank_order_id FROM whole_orders) THEN 'no_document'
            WHEN bank_order_id IN (SELECT bank_order_id FROM order_lines) THEN 'not_first_reference'
            ELSE 'never_named' END AS reason,
       count(*) AS transactions, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount), 0) AS net_amount
FROM settlements ANTI JOIN referenced USING (bank_order_id) GROUP BY bank_order_id
