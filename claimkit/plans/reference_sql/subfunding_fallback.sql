WITH
-- include: _dimensions
done AS (SELECT 1)
SELECT version, procedure_code, procedure_subfunding FROM dim_procedure
