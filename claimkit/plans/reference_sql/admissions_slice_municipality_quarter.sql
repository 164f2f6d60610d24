WITH
-- include: _claims
quarter AS (
    SELECT *, upper(substr(_file, 3, 2)) AS uf FROM en_rd
    WHERE regexp_full_match(_file, '(?i)RD[a-z]{2}[0-9]{4}[a-z]?\.dbc')
      AND '20' || substr(_file, 5, 4) BETWEEN '202201' AND '202203'
      AND regexp_full_match('20' || substr(_file, 5, 4), '[0-9]{4}(0[1-9]|1[0-2])')
),
top AS (
    SELECT uf, provider_municipality_code AS m FROM quarter
    WHERE uf IS NOT NULL AND provider_municipality_code IS NOT NULL
    GROUP BY 1, 2 ORDER BY count(*) DESC, uf ASC, m ASC LIMIT 1
)
SELECT aih_status, processing_ym, processing_date, processing_year, processing_month, processing_month_label, procedure_code, procedure_label, procedure_group, procedure_subgroup, procedure_form, procedure_complexity, procedure_funding, procedure_subfunding, diagnosis, value_total, frequency, aih_number, residence_municipality, residence_region, residence_microregion, residence_mesoregion, residence_state, establishment, provider_municipality_code, provider_municipality, provider_region FROM quarter
WHERE uf = (SELECT uf FROM top) AND provider_municipality_code = (SELECT m FROM top)
