WITH
-- include: _claims
done AS (SELECT 1)
SELECT admission_date, admission_my, admission_ym, admission_year, admission_month, processing_my, processing_ym, processing_year, processing_month, processing_month_label, qty_approved, value_approved, qty_acts, frequency, aih_number, procedure_code, procedure_label, procedure_group, procedure_subgroup, procedure_form, procedure_complexity, procedure_funding, procedure_subfunding, secondary_code, secondary_label, secondary_group, secondary_subgroup, secondary_form, secondary_complexity, secondary_funding, secondary_subfunding, value_type, occupation, diagnosis, residence_municipality, residence_region, residence_microregion, residence_mesoregion, residence_state, establishment, provider_municipality_code, provider_municipality, provider_region FROM en_sp
