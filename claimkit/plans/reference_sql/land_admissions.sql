SELECT upper(substr(source_file, 3, 2)) AS uf, '20' || substr(source_file, 5, 4) AS ym, source_file, N_AIH
FROM approved_admissions
WHERE regexp_full_match(source_file, '(?i)RD[a-z]{2}[0-9]{4}[a-z]?\.dbc')
  AND regexp_full_match('20' || substr(source_file, 5, 4), '[0-9]{4}(0[1-9]|1[0-2])')
  AND '20' || substr(source_file, 5, 4) BETWEEN '202101' AND '202212'
