WITH
-- include: _dimensions
done AS (SELECT 1)
SELECT f.N_AIH, f.MUNIC_RES, f.MUNIC_MOV,
       mr.nome_municipio AS residence_municipality,
        mr.nome_regiao AS residence_region,
        mr.nome_microrregiao AS residence_microregion,
        mr.nome_mesorregiao AS residence_mesoregion,
        mr.nome_estado AS residence_state,
       mp.nome_municipio AS provider_municipality, mp.nome_regiao AS provider_region
FROM approved_admissions f
LEFT JOIN dim_municipality mr ON mr.id_municipio = CASE WHEN length(f.MUNIC_RES) = 7 THEN substr(f.MUNIC_RES, 1, 6) ELSE f.MUNIC_RES END
LEFT JOIN dim_municipality mp ON mp.id_municipio = CASE WHEN length(f.MUNIC_MOV) = 7 THEN substr(f.MUNIC_MOV, 1, 6) ELSE f.MUNIC_MOV END
