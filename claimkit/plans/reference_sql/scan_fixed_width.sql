WITH
-- include: _snapshots
done AS (SELECT 1)
SELECT version,
       max(CASE WHEN column_name = 'CO_GRUPO' THEN value END) AS CO_GRUPO,
       max(CASE WHEN column_name = 'NO_GRUPO' THEN value END) AS NO_GRUPO,
       max(CASE WHEN column_name = 'DT_COMPETENCIA' THEN value END) AS DT_COMPETENCIA
FROM sliced WHERE tbl = 'tb_grupo'
GROUP BY version, line_no
