SELECT upper(substr(source_file, 3, 2)) AS uf, '20' || substr(source_file, 5, 4) AS ym, source_file, PA_CODUNI
FROM outpatient_production
WHERE regexp_full_match(source_file, '(?i)PA[a-z]{2}[0-9]{4}[a-z]?\.dbc')
  AND regexp_full_match('20' || substr(source_file, 5, 4), '[0-9]{4}(0[1-9]|1[0-2])')
