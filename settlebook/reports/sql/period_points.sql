SELECT doc_no, order_id, export_month AS period,
       concat_ws(' ', year(export_month),
                 ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август',
                  'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'][month(export_month)], 'Баллы') AS label,
       points AS order_points,
       CASE WHEN date_trunc('month', written_at) = export_month THEN points ELSE 0 END AS credited_points,
       CASE WHEN written_at IS NULL THEN 'undated'
            WHEN date_trunc('month', written_at) = export_month THEN 'credited'
            ELSE 'other_month' END AS outcome
FROM kept JOIN whole_orders USING (order_id) WHERE points <> 0
