WITH
-- include: _claims
done AS (SELECT 1)
SELECT 'PA' AS family, count(*) AS rows,
       count(*) FILTER (WHERE procedure_label IS NULL) AS unresolved_procedure,
       CAST(NULL AS BIGINT) AS secondary_unresolved,
       count(*) FILTER (WHERE _res = '999999') AS residence_unknown,
       count(*) FILTER (WHERE _res IS NOT NULL AND _res <> '999999' AND residence_municipality IS NULL) AS residence_unmatched,
       count(*) FILTER (WHERE diagnosis = '0000-Nao informado') AS diagnosis_unmatched,
       count(*) FILTER (WHERE establishment IS NULL) AS no_establishment
FROM en_pa WHERE processing_ym BETWEEN '202101' AND '202212'
UNION ALL
SELECT 'RD' AS family, count(*) AS rows,
       count(*) FILTER (WHERE procedure_label IS NULL) AS unresolved_procedure,
       CAST(NULL AS BIGINT) AS secondary_unresolved,
       count(*) FILTER (WHERE _res = '999999') AS residence_unknown,
       count(*) FILTER (WHERE _res IS NOT NULL AND _res <> '999999' AND residence_municipality IS NULL) AS residence_unmatched,
       count(*) FILTER (WHERE diagnosis = '0000-Nao informado') AS diagnosis_unmatched,
       count(*) FILTER (WHERE establishment IS NULL) AS no_establishment
FROM en_rd WHERE processing_ym BETWEEN '202101' AND '202212'
UNION ALL
SELECT 'RJ' AS family, count(*) AS rows,
       count(*) FILTER (WHERE procedure_label IS NULL) AS unresolved_procedure,
       CAST(NULL AS BIGINT) AS secondary_unresolved,
       count(*) FILTER (WHERE _res = '999999') AS residence_unknown,
       count(*) FILTER (WHERE _res IS NOT NULL AND _res <> '999999' AND residence_municipality IS NULL) AS residence_unmatched,
       count(*) FILTER (WHERE diagnosis = '0000-Nao informado') AS diagnosis_unmatched,
       count(*) FILTER (WHERE establishment IS NULL) AS no_establishment
FROM en_rj WHERE processing_ym BETWEEN '202101' AND '202212'
UNION ALL
SELECT 'SP' AS family, count(*) AS rows,
       count(*) FILTER (WHERE procedure_label IS NULL) AS unresolved_procedure,
       count(*) FILTER (WHERE secondary_label IS NULL) AS secondary_unresolved,
       count(*) FILTER (WHERE _res = '999999') AS residence_unknown,
       count(*) FILTER (WHERE _res IS NOT NULL AND _res <> '999999' AND residence_municipality IS NULL) AS residence_unmatched,
       count(*) FILTER (WHERE diagnosis = '0000-Nao informado') AS diagnosis_unmatched,
       count(*) FILTER (WHERE establishment IS NULL) AS no_establishment
FROM en_sp WHERE processing_ym BETWEEN '202101' AND '202212'
