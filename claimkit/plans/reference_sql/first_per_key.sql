SELECT CNES, FANTASIA, RAZ_SOCI FROM (
    SELECT *, row_number() OVER (PARTITION BY CNES ORDER BY FANTASIA ASC NULLS LAST, RAZ_SOCI ASC NULLS LAST) AS rn
    FROM establishment_names
) WHERE rn = 1
