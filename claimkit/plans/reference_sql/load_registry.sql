WITH st AS (
    SELECT *, '20' || substr(source_file, 5, 4) AS ym FROM establishment_registry
    WHERE upper(substr(source_file, 1, 2)) = 'ST'
)
SELECT CNES, COMPETEN, CODUFMUN, source_file FROM st WHERE ym = (SELECT max(ym) FROM st)
