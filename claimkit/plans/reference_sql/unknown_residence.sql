WITH
-- include: _dimensions
done AS (SELECT 1)
SELECT f.PA_MUNPCN,
       CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_municipio END AS residence_municipality,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_regiao END AS residence_region,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_microrregiao END AS residence_microregion,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_mesorregiao END AS residence_mesoregion,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_estado END AS residence_state
FROM outpatient_production f
LEFT JOIN dim_municipality mr ON mr.id_municipio = CASE WHEN length(f.PA_MUNPCN) = 7 THEN substr(f.PA_MUNPCN, 1, 6) ELSE f.PA_MUNPCN END
