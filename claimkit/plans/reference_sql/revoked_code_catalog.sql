WITH
-- include: _dimensions
done AS (SELECT 1)
, ordered AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM complete
)
SELECT b.procedure_code, o.version AS revoked_in, o.prev AS last_version, b.procedure_label AS last_label
FROM ordered o
JOIN dim_procedure b ON b.version = o.prev
WHERE NOT EXISTS (SELECT 1 FROM dim_procedure a WHERE a.version = o.version AND a.procedure_code = b.procedure_code)
