-- The label dimensions: procedures (complete months only), diagnoses and
-- occupations (every counted month with the table's layout), municipalities
-- and the establishments of the latest registry month.
-- include: _snapshots
fields AS (
    SELECT version, tbl, line_no, column_name,
           regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS value
    FROM sliced
),
proc AS (
    SELECT version,
           max(CASE WHEN column_name = 'CO_PROCEDIMENTO' THEN value END) AS code,
           max(CASE WHEN column_name = 'NO_PROCEDIMENTO' THEN value END) AS name,
           max(CASE WHEN column_name = 'TP_COMPLEXIDADE' THEN value END) AS cx,
           max(CASE WHEN column_name = 'CO_FINANCIAMENTO' THEN value END) AS fin,
           max(CASE WHEN column_name = 'CO_RUBRICA' THEN value END) AS rub
    FROM fields WHERE tbl = 'tb_procedimento' AND version IN (SELECT version FROM complete)
    GROUP BY version, line_no
),
grp AS (
    SELECT version,
           max(CASE WHEN column_name = 'CO_GRUPO' THEN value END) AS g,
           max(CASE WHEN column_name = 'NO_GRUPO' THEN value END) AS name
    FROM fields WHERE tbl = 'tb_grupo' GROUP BY version, line_no
),
sub AS (
    SELECT version,
           max(CASE WHEN column_name = 'CO_GRUPO' THEN value END) AS g,
           max(CASE WHEN column_name = 'CO_SUB_GRUPO' THEN value END) AS s,
           max(CASE WHEN column_name = 'NO_SUB_GRUPO' THEN value END) AS name
    FROM fields WHERE tbl = 'tb_sub_grupo' GROUP BY version, line_no
),
frm AS (
    SELECT version,
           max(CASE WHEN column_name = 'CO_GRUPO' THEN value END) AS g,
           max(CASE WHEN column_name = 'CO_SUB_GRUPO' THEN value END) AS s,
           max(CASE WHEN column_name = 'CO_FORMA_ORGANIZACAO' THEN value END) AS f,
           max(CASE WHEN column_name = 'NO_FORMA_ORGANIZACAO' THEN value END) AS name
    FROM fields WHERE tbl = 'tb_forma_organizacao' GROUP BY version, line_no
),
fin AS (
    SELECT version,
           max(CASE WHEN column_name = 'CO_FINANCIAMENTO' THEN value END) AS code,
           max(CASE WHEN column_name = 'NO_FINANCIAMENTO' THEN value END) AS name
    FROM fields WHERE tbl = 'tb_financiamento' GROUP BY version, line_no
),
rub AS (
    SELECT version,
           max(CASE WHEN column_name = 'CO_RUBRICA' THEN value END) AS code,
           max(CASE WHEN column_name = 'NO_RUBRICA' THEN value END) AS name
    FROM fields WHERE tbl = 'tb_rubrica' GROUP BY version, line_no
),
dim_procedure AS (
    SELECT p.version,
           p.code AS procedure_code,
           p.code || '-' || p.name AS procedure_label,
           substr(p.code, 1, 2) || '-' || g.name AS procedure_group,
           substr(p.code, 1, 4) || '-' || s.name AS procedure_subgroup,
           substr(p.code, 1, 6) || '-' || f.name AS procedure_form,
           CASE p.cx WHEN '0' THEN '0-Não se Aplica' WHEN '1' THEN '1-Atenção Básica'
                     WHEN '2' THEN '2-Média Complexidade' WHEN '3' THEN '3-Alta Complexidade' END
               AS procedure_complexity,
           p.fin || '-' || fi.name AS procedure_funding,
           coalesce(p.rub || '-' || r.name,
                    CASE p.fin WHEN '01' THEN 'Atenção Básica (PAB)'
                               WHEN '06' THEN 'Média e Alta Complexidade (MAC)'
                               WHEN '07' THEN 'Vigilância em Saúde' END) AS procedure_subfunding
    FROM proc p
    LEFT JOIN grp g ON g.version = p.version AND g.g = substr(p.code, 1, 2)
    LEFT JOIN sub s ON s.version = p.version AND s.g = substr(p.code, 1, 2) AND s.s = substr(p.code, 3, 2)
    LEFT JOIN frm f ON f.version = p.version AND f.g = substr(p.code, 1, 2) AND f.s = substr(p.code, 3, 2)
                   AND f.f = substr(p.code, 5, 2)
    LEFT JOIN fin fi ON fi.version = p.version AND fi.code = p.fin
    LEFT JOIN rub r ON r.version = p.version AND r.code = p.rub AND r.code <> ''
),
dim_diagnosis AS (
    SELECT version, code, code || '-' || name AS label
    FROM (
        SELECT version,
               max(CASE WHEN column_name = 'CO_CID' THEN value END) AS code,
               max(CASE WHEN column_name = 'NO_CID' THEN value END) AS name
        FROM fields WHERE tbl = 'tb_cid' GROUP BY version, line_no
    )
),
dim_occupation AS (
    SELECT version, code, name, code || '-' || name AS label
    FROM (
        SELECT version,
               max(CASE WHEN column_name = 'CO_OCUPACAO' THEN value END) AS code,
               max(CASE WHEN column_name = 'NO_OCUPACAO' THEN value END) AS name
        FROM fields WHERE tbl = 'tb_ocupacao' GROUP BY version, line_no
    )
),
dim_municipality AS (
    SELECT substr(CAST(id AS VARCHAR), 1, 6) AS id_municipio,
           nome AS nome_municipio,
           microrregiao.nome AS nome_microrregiao,
           microrregiao.mesorregiao.nome AS nome_mesorregiao,
           CAST(microrregiao.mesorregiao.UF.id AS BIGINT) AS id_estado,
           microrregiao.mesorregiao.UF.nome AS nome_estado,
           microrregiao.mesorregiao.UF.regiao.nome AS nome_regiao
    FROM municipalities
),
registry_latest AS (
    SELECT max(COMPETEN) AS month FROM establishment_registry
),
dim_establishment AS (
    SELECT CNES, FANTASIA, (SELECT month FROM registry_latest) AS COMPETEN,
           CNES || '-' || regexp_replace(FANTASIA, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS establishment
    FROM (
        SELECT c.CNES, n.FANTASIA,
               row_number() OVER (PARTITION BY c.CNES ORDER BY n.FANTASIA ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT CNES FROM establishment_registry
              WHERE COMPETEN = (SELECT month FROM registry_latest)) c
        LEFT JOIN establishment_names n ON n.CNES = c.CNES
    )
    WHERE rn = 1
),
