WITH top AS (
    SELECT CNES FROM approved_admissions WHERE CNES IS NOT NULL GROUP BY CNES ORDER BY count(*) DESC, CNES ASC LIMIT 3
)
SELECT source_file, N_AIH, CNES, MUNIC_MOV FROM approved_admissions WHERE CNES IN (SELECT CNES FROM top)
