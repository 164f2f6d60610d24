WITH wanted AS (
    SELECT DISTINCT substr(file_name, 17, 6) AS version, file_name
    FROM file_listing
    WHERE directory = 'sigtap' AND regexp_full_match(file_name, 'TabelaUnificada_[0-9]{6}_.*\.zip')
      AND substr(file_name, 17, 6) BETWEEN '202101' AND '202212'
),
stored AS (SELECT DISTINCT substr(archive, 17, 6) AS version FROM code_table_lines)
SELECT version, 'load' AS action FROM (SELECT version FROM wanted EXCEPT SELECT version FROM stored)
UNION ALL
SELECT version, 'stale' AS action FROM (SELECT version FROM stored EXCEPT SELECT version FROM wanted)
