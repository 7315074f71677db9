WITH landed AS (
    SELECT TRY_CAST(regexp_extract(bank_order_ref, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) AS landed_for,
           first(report_id ORDER BY file_no) AS landed_id
    FROM report_archives WHERE report_kind = 'settlement' AND landed_for IS NOT NULL GROUP BY ALL
)
SELECT coalesce(bank_order_id, landed_for) AS bank_order_id,
       coalesce(stored.report_id, landed_id) AS report_id,
       CASE WHEN stored.report_id IS NOT NULL THEN 'kept'
            WHEN stored.bank_order_id IS NULL THEN 'inserted'
            WHEN landed_id IS NULL THEN 'still_missing'
            ELSE 'repaired' END AS action
FROM report_registry AS stored FULL JOIN landed ON bank_order_id = landed_for
