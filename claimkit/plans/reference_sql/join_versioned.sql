WITH
-- include: _dimensions
done AS (SELECT 1)
SELECT f.PA_PROC_ID, f.PA_CMP, dp.procedure_label, dp.procedure_group, dp.procedure_subgroup, dp.procedure_form, dp.procedure_complexity, dp.procedure_funding, dp.procedure_subfunding
FROM outpatient_production f
LEFT JOIN dim_procedure dp ON dp.procedure_code = f.PA_PROC_ID AND dp.version = f.PA_CMP
