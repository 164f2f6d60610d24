WITH pa AS (SELECT *, CASE WHEN length(PA_UFMUN) = 7 THEN substr(PA_UFMUN, 1, 6) ELSE PA_UFMUN END AS m FROM outpatient_production),
top_m AS (SELECT m FROM pa WHERE m IS NOT NULL GROUP BY m ORDER BY count(*) DESC, m ASC LIMIT 1),
top_e AS (SELECT PA_CODUNI AS e FROM pa WHERE PA_CODUNI IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1),
rule AS (SELECT EXISTS (SELECT 1 FROM pa WHERE m IN (SELECT m FROM top_m)) AS by_m)
SELECT source_file, PA_CODUNI, PA_UFMUN, PA_PROC_ID, PA_MVM FROM pa
WHERE CASE WHEN (SELECT by_m FROM rule) THEN m IN (SELECT m FROM top_m)
           ELSE PA_CODUNI IN (SELECT e FROM top_e) END
