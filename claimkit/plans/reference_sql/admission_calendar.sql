SELECT SP_DTINTER,
       CASE WHEN regexp_full_match(SP_DTINTER, '[0-9]{8}') THEN CAST(try_strptime(SP_DTINTER, '%Y%m%d') AS DATE) END
           AS admission_date,
       CASE WHEN regexp_full_match(substr(SP_DTINTER, 1, 4), '[0-9]+') THEN CAST(substr(SP_DTINTER, 1, 4) AS INTEGER) END
           AS admission_year,
       CASE WHEN regexp_full_match(substr(SP_DTINTER, 5, 2), '[0-9]+') THEN CAST(substr(SP_DTINTER, 5, 2) AS INTEGER) END
           AS admission_month,
       substr(SP_DTINTER, 1, 6) AS admission_ym,
       substr(SP_DTINTER, 5, 2) || '-' || substr(SP_DTINTER, 1, 4) AS admission_my
FROM professional_services
