SELECT DISTINCT PA_CMP AS version FROM outpatient_production
WHERE regexp_full_match(source_file, '(?i)PA[a-z]{2}[0-9]{4}[a-z]?\.dbc')
  AND upper(substr(source_file, 3, 2)) IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO')
  AND '20' || substr(source_file, 5, 4) BETWEEN '202101' AND '202212'
  AND regexp_full_match('20' || substr(source_file, 5, 4), '[0-9]{4}(0[1-9]|1[0-2])')
  AND regexp_full_match(PA_CMP, '[0-9]{4}(0[1-9]|1[0-2])')
