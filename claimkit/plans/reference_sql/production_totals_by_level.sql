WITH
-- include: _dimensions
done AS (SELECT 1)
, claims AS (
    SELECT nome_regiao AS region, id_estado AS state_id,
           CASE WHEN length(PA_UFMUN) = 7 THEN substr(PA_UFMUN, 1, 6) ELSE PA_UFMUN END AS municipality_code,
           PA_PROC_ID, PA_CODUNI,
           CASE WHEN regexp_full_match(trim(PA_QTDAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18)) AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(trim(PA_VALAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(PA_VALAPR) AS DECIMAL(18,2)) END AS value
    FROM outpatient_production f
    LEFT JOIN dim_municipality m
        ON m.id_municipio = CASE WHEN length(PA_UFMUN) = 7 THEN substr(PA_UFMUN, 1, 6) ELSE PA_UFMUN END
)
SELECT CAST(p AS INTEGER) AS place_level, CASE WHEN p >= 1 THEN region END AS region, CASE WHEN p >= 2 THEN state_id END AS state_id,
       CASE WHEN p >= 3 THEN municipality_code END AS municipality_code, CAST(c AS INTEGER) AS procedure_level,
       CASE WHEN c >= 1 THEN substr(PA_PROC_ID, 1, CAST(2 * c AS INTEGER)) END AS procedure_prefix,
       count(*) AS lines, count(DISTINCT PA_CODUNI) AS establishments, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(value), 0) AS DECIMAL(28,2)) AS value
FROM claims, range(4) a(p), range(4) b(c)
GROUP BY 1, 2, 3, 4, 5, 6
