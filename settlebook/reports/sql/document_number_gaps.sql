WITH present AS (
    SELECT DISTINCT regexp_replace(doc_no, '-\d+$', '') AS series,
           TRY_CAST(regexp_extract(doc_no, '\d+$') AS BIGINT) AS number
    FROM erp_docs WHERE regexp_full_match(doc_no, '(?s).+-\d{1,18}')
)
SELECT series, number + 1 AS gap_from,
       lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS gap_to,
       gap_to - number AS missing_count
FROM present QUALIFY gap_to > number
