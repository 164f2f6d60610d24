WITH
-- include: _claims
done AS (SELECT 1)
SELECT aih_status, processing_ym, processing_date, processing_year, processing_month, processing_month_label, procedure_code, procedure_label, procedure_group, procedure_subgroup, procedure_form, procedure_complexity, procedure_funding, procedure_subfunding, diagnosis, value_total, frequency, aih_number, residence_municipality, residence_region, residence_microregion, residence_mesoregion, residence_state, establishment, provider_municipality_code, provider_municipality, provider_region FROM en_rj
WHERE substr(upper(_file), 1, 2) = 'RJ' AND substr(upper(_file), 3, 2) IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO')
