WITH
-- include: _dimensions
done AS (SELECT 1)
SELECT f.PA_CODUNI, f.PA_MVM, es.establishment
FROM outpatient_production f LEFT JOIN dim_establishment es ON es.CNES = f.PA_CODUNI
