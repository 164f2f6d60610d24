WITH RECURSIVE
known AS (SELECT substr(CAST(id AS VARCHAR), 1, 6) AS code FROM municipalities)
, flows AS (
    SELECT r AS residence, p AS provider, count(*) AS n
    FROM (
        SELECT CASE WHEN length(MUNIC_RES) = 7 THEN substr(MUNIC_RES, 1, 6) ELSE MUNIC_RES END AS r,
               CASE WHEN length(MUNIC_MOV) = 7 THEN substr(MUNIC_MOV, 1, 6) ELSE MUNIC_MOV END AS p
        FROM approved_admissions
    )
    WHERE r IN (SELECT code FROM known) AND p IN (SELECT code FROM known)
    GROUP BY 1, 2
)
, main AS (
    SELECT residence, provider FROM flows
    QUALIFY row_number() OVER (PARTITION BY residence ORDER BY n DESC, provider) = 1
)
, links AS (
    SELECT residence AS a, provider AS b FROM main
    UNION SELECT provider, residence FROM main
    UNION SELECT provider, provider FROM main
)
, reached AS (
    SELECT a, b FROM links
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
, regions AS (SELECT a AS code, least(a, min(b)) AS region FROM reached GROUP BY 1)
SELECT c.code AS municipality_code, m.provider AS main_destination, c.region,
       (SELECT count(*) FROM regions s WHERE s.region = c.region) AS region_size,
       CAST(coalesce((SELECT sum(n) FROM flows f WHERE f.residence = c.code), 0) AS BIGINT) AS admissions,
       CAST(coalesce((SELECT sum(n) FROM flows f JOIN regions p ON p.code = f.provider
                      WHERE f.residence = c.code AND p.region = c.region), 0) AS BIGINT) AS admissions_in_region
FROM regions c LEFT JOIN main m ON m.residence = c.code
