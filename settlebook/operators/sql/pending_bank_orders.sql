SELECT referenced.bank_order_id, strftime(bank_day, '%Y-%m-%dT00:00:00Z') AS request_time,
       CASE WHEN stored.bank_order_id IS NULL THEN 'never_requested' ELSE 'request_failed' END AS reason
FROM referenced LEFT JOIN report_registry AS stored ON stored.bank_order_id = referenced.bank_order_id
WHERE report_id IS NULL
