WITH
-- include: _dimensions
done AS (SELECT 1)
, asked AS (
    SELECT DISTINCT PA_PROC_ID, PA_CMP, CAST(substr(PA_CMP, 1, 4) AS INTEGER) * 12 + CAST(substr(PA_CMP, 5, 2) AS INTEGER) AS m
    FROM outpatient_production WHERE regexp_full_match(PA_CMP, '[0-9]{4}(0[1-9]|1[0-2])')
)
, near AS (
    SELECT a.*, d.*, CAST(substr(d.version, 1, 4) AS INTEGER) * 12 + CAST(substr(d.version, 5, 2) AS INTEGER) - a.m AS away
    FROM asked a JOIN dim_procedure d ON d.procedure_code = a.PA_PROC_ID
    QUALIFY row_number() OVER (PARTITION BY a.PA_PROC_ID, a.PA_CMP ORDER BY abs(away), away) = 1
)
SELECT f.PA_PROC_ID, f.PA_CMP, n.version AS snapshot_used, n.away AS months_away, n.procedure_label, n.procedure_group,
       n.procedure_subgroup, n.procedure_form, n.procedure_complexity, n.procedure_funding, n.procedure_subfunding
FROM outpatient_production f LEFT JOIN near n ON n.PA_PROC_ID = f.PA_PROC_ID AND n.PA_CMP = f.PA_CMP
