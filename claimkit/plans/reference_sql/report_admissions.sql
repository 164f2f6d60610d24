WITH
-- include: _claims
done AS (SELECT 1)
SELECT aih_status, processing_ym, processing_date, processing_year, processing_month, processing_month_label, procedure_code, procedure_label, procedure_group, procedure_subgroup, procedure_form, procedure_complexity, procedure_funding, procedure_subfunding, diagnosis, value_total, frequency, aih_number, residence_municipality, residence_region, residence_microregion, residence_mesoregion, residence_state, establishment, provider_municipality_code, provider_municipality, provider_region FROM en_rd
WHERE regexp_full_match(_file, '(?i)[a-z]{2}[a-z]{2}[0-9]{2}[0-9]{2}[a-z]?\.dbc')
  AND upper(substr(_file, 1, 2)) = 'RD'
  AND upper(substr(_file, 3, 2)) IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO')
  AND '20' || substr(_file, 5, 4) BETWEEN '202101' AND '202212'
  AND regexp_full_match('20' || substr(_file, 5, 4), '[0-9]{4}(0[1-9]|1[0-2])')
