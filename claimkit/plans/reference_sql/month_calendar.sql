SELECT PA_CMP, PA_MVM,
       make_date(CAST(substr(s, 1, 4) AS INTEGER), CAST(substr(s, 5, 2) AS INTEGER), 1) AS service_date,
       CAST(substr(s, 1, 4) AS INTEGER) AS service_year,
       CAST(substr(s, 5, 2) AS INTEGER) AS service_month,
       s AS service_ym,
       substr(s, 5, 2) || '-' || substr(s, 1, 4) AS service_my,
       substr(s, 5, 2) || ' - ' || ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][CAST(substr(s, 5, 2) AS INTEGER)] AS service_month_label,
       make_date(CAST(substr(p, 1, 4) AS INTEGER), CAST(substr(p, 5, 2) AS INTEGER), 1) AS processing_date,
       CAST(substr(p, 1, 4) AS INTEGER) AS processing_year,
       CAST(substr(p, 5, 2) AS INTEGER) AS processing_month,
       p AS processing_ym,
       substr(p, 5, 2) || '-' || substr(p, 1, 4) AS processing_my,
       substr(p, 5, 2) || ' - ' || ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][CAST(substr(p, 5, 2) AS INTEGER)] AS processing_month_label
FROM (SELECT *, CASE WHEN regexp_full_match(trim(PA_CMP), '[0-9]{4}(0[1-9]|1[0-2])') THEN trim(PA_CMP) END AS s, CASE WHEN regexp_full_match(trim(PA_MVM), '[0-9]{4}(0[1-9]|1[0-2])') THEN trim(PA_MVM) END AS p FROM outpatient_production)
