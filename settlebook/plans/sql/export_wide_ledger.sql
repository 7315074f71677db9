WITH kinds (kind, kind_rank, word) AS (
    VALUES ('accrual', 1, 'Начисления'), ('return', 2, 'Возвраты'), ('points', 3, 'Баллы')
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS row_no,
           CAST(date_trunc('month', written_at) AS DATE) AS own_month
    FROM kept
), period_columns AS (
    SELECT *, CAST(7 + row_number() OVER (ORDER BY period, kind_rank) AS INTEGER) AS column_no
    FROM (SELECT period, 'accrual' AS kind FROM listed
          UNION SELECT period, 'return' FROM listed
          UNION SELECT own_month, 'points' FROM numbered WHERE own_month IS NOT NULL)
    JOIN kinds USING (kind)
), cells AS (
    SELECT doc_no, row_no, period, kind, amount FROM numbered JOIN listed_sums USING (order_id)
    UNION ALL
    SELECT doc_no, row_no, own_month, 'points', points FROM numbered JOIN whole_orders USING (order_id)
)
SELECT doc_no, column_no, row_no,
       concat_ws(' ', year(period),
                 ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август',
                  'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'][month(period)], word) AS header,
       amount
FROM cells JOIN period_columns USING (period, kind) WHERE amount <> 0
