WITH
-- include: _dimensions
done AS (SELECT 1)
SELECT f.SP_NAIH, f.SP_PROCREA, f.SP_ATOPROF, f.v AS version,
       dp.procedure_label AS procedure_label,
        dp.procedure_group AS procedure_group,
        dp.procedure_subgroup AS procedure_subgroup,
        dp.procedure_form AS procedure_form,
        dp.procedure_complexity AS procedure_complexity,
        dp.procedure_funding AS procedure_funding,
        dp.procedure_subfunding AS procedure_subfunding,
       ds.procedure_label AS secondary_label,
        ds.procedure_group AS secondary_group,
        ds.procedure_subgroup AS secondary_subgroup,
        ds.procedure_form AS secondary_form,
        ds.procedure_complexity AS secondary_complexity,
        ds.procedure_funding AS secondary_funding,
        ds.procedure_subfunding AS secondary_subfunding
FROM (SELECT *, SP_AA || CASE WHEN length(SP_MM) < 2 THEN lpad(SP_MM, 2, '0') ELSE SP_MM END AS v FROM professional_services) f
LEFT JOIN dim_procedure dp ON dp.procedure_code = f.SP_PROCREA AND dp.version = f.v
LEFT JOIN dim_procedure ds ON ds.procedure_code = f.SP_ATOPROF AND ds.version = f.v
