WITH
-- include: _dimensions
wanted AS (
    SELECT DISTINCT substr(file_name, 17, 6) AS version, file_name
    FROM file_listing
    WHERE directory = 'sigtap' AND regexp_full_match(file_name, 'TabelaUnificada_[0-9]{6}_.*\.zip')
      AND substr(file_name, 17, 6) BETWEEN '202101' AND '202212'
)
SELECT * FROM dim_procedure WHERE version IN (SELECT version FROM wanted)
