SELECT source_file, N_AIH, CNES, MES_CMPT, VAL_TOT FROM approved_admissions
UNION ALL
SELECT source_file, N_AIH, CNES, MES_CMPT, VAL_TOT FROM rejected_admissions
