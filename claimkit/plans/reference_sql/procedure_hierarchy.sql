SELECT PA_PROC_ID,
       substr(PA_PROC_ID, 1, 2) AS group_key, substr(PA_PROC_ID, 3, 2) AS subgroup_key,
       substr(PA_PROC_ID, 5, 2) AS form_key, substr(PA_PROC_ID, 1, 2) AS group_prefix,
       substr(PA_PROC_ID, 1, 4) AS subgroup_prefix, substr(PA_PROC_ID, 1, 6) AS form_prefix
FROM (SELECT DISTINCT PA_PROC_ID FROM outpatient_production)
