WITH
-- include: _claims
done AS (SELECT 1)
SELECT DISTINCT 'main' AS role, procedure_code AS code FROM en_sp WHERE procedure_label IS NULL
UNION
SELECT DISTINCT 'secondary' AS role, secondary_code AS code FROM en_sp WHERE secondary_label IS NULL
