WITH
-- include: _snapshots
tariffs AS (
    SELECT p.version, p.value AS code, CAST(v.value AS DECIMAL(12,0)) AS cents
    FROM sliced p JOIN sliced v ON v.version = p.version AND v.tbl = p.tbl AND v.line_no = p.line_no
    WHERE p.tbl = 'tb_procedimento' AND p.column_name = 'CO_PROCEDIMENTO' AND v.column_name = 'VL_SA'
      AND regexp_full_match(v.value, '[0-9]+')
)
, claims AS (
    SELECT PA_CODUNI, PA_MVM,
           CASE WHEN regexp_full_match(trim(PA_VALAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(PA_VALAPR) AS DECIMAL(18,2)) END AS paid,
           CAST(CASE WHEN regexp_full_match(trim(PA_QTDAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18)) AS BIGINT) END AS DECIMAL(19,0))
               * cents * CAST(0.01 AS DECIMAL(2,2)) AS expected
    FROM outpatient_production LEFT JOIN tariffs ON version = PA_CMP AND code = PA_PROC_ID
)
SELECT PA_CODUNI, PA_MVM, count(*) AS lines, count(paid - expected) AS priced_lines,
       CAST(coalesce(sum(paid) FILTER (expected IS NOT NULL), 0) AS DECIMAL(28,2)) AS paid_value,
       CAST(coalesce(sum(expected) FILTER (paid IS NOT NULL), 0) AS DECIMAL(28,2)) AS expected_value,
       CAST(coalesce(sum(paid - expected) FILTER (paid > expected), 0) AS DECIMAL(28,2)) AS overpaid_value,
       CAST(coalesce(sum(expected - paid) FILTER (paid < expected), 0) AS DECIMAL(28,2)) AS underpaid_value
FROM claims GROUP BY 1, 2
