-- Every claim row labelled as the enrichment jobs label it, with the raw
-- file name (_file), the residence code (_res) and the version (_v) kept for
-- selections. Procedure, diagnosis and occupation match on the exact month.
-- include: _dimensions
pa_raw AS (
    SELECT *, CASE WHEN length(PA_UFMUN) = 7 THEN substr(PA_UFMUN, 1, 6) ELSE PA_UFMUN END AS _prov, CASE WHEN length(PA_MUNPCN) = 7 THEN substr(PA_MUNPCN, 1, 6) ELSE PA_MUNPCN END AS _rescut,
           CASE WHEN regexp_full_match(trim(PA_CMP), '[0-9]{4}(0[1-9]|1[0-2])') THEN trim(PA_CMP) END AS _s, CASE WHEN regexp_full_match(trim(PA_MVM), '[0-9]{4}(0[1-9]|1[0-2])') THEN trim(PA_MVM) END AS _p
    FROM outpatient_production
),
en_pa AS (
    SELECT
        make_date(CAST(substr(_s, 1, 4) AS INTEGER), CAST(substr(_s, 5, 2) AS INTEGER), 1) AS service_date,
        CAST(substr(_s, 1, 4) AS INTEGER) AS service_year,
        CAST(substr(_s, 5, 2) AS INTEGER) AS service_month,
        substr(_s, 5, 2) || ' - ' || ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][CAST(substr(_s, 5, 2) AS INTEGER)] AS service_month_label,
        _s AS service_ym,
        substr(_s, 5, 2) || '-' || substr(_s, 1, 4) AS service_my,
        make_date(CAST(substr(_p, 1, 4) AS INTEGER), CAST(substr(_p, 5, 2) AS INTEGER), 1) AS processing_date,
        CAST(substr(_p, 1, 4) AS INTEGER) AS processing_year,
        CAST(substr(_p, 5, 2) AS INTEGER) AS processing_month,
        substr(_p, 5, 2) || ' - ' || ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][CAST(substr(_p, 5, 2) AS INTEGER)] AS processing_month_label,
        _p AS processing_ym,
        substr(_p, 5, 2) || '-' || substr(_p, 1, 4) AS processing_my,
        coalesce(dg.label, '0000-Nao informado') AS diagnosis,
        f.PA_PROC_ID AS procedure_code,
        dp.procedure_label AS procedure_label,
        dp.procedure_group AS procedure_group,
        dp.procedure_subgroup AS procedure_subgroup,
        dp.procedure_form AS procedure_form,
        dp.procedure_complexity AS procedure_complexity,
        dp.procedure_funding AS procedure_funding,
        dp.procedure_subfunding AS procedure_subfunding,
        oc.name AS occupation,
        CASE f.PA_DOCORIG WHEN 'C' THEN 'BPA - Consolidado' WHEN 'I' THEN 'BPA - Individualizado'
            WHEN 'P' THEN 'APAC - Procedimento Principal' WHEN 'S' THEN 'APAC - Procedimento Secundario' END
            AS record_instrument,
        CASE WHEN regexp_full_match(trim(f.PA_QTDAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(f.PA_QTDAPR) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f.PA_QTDAPR) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(f.PA_QTDAPR) AS DECIMAL(38,18)) AS BIGINT) END AS frequency,
        CASE WHEN regexp_full_match(trim(f.PA_QTDPRO), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(f.PA_QTDPRO) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f.PA_QTDPRO) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(f.PA_QTDPRO) AS DECIMAL(38,18)) AS BIGINT) END AS qty_presented,
        CASE WHEN regexp_full_match(trim(f.PA_VALAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.PA_VALAPR) AS DECIMAL(18,2)) END AS value_approved,
        CASE WHEN regexp_full_match(trim(f.PA_VALPRO), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.PA_VALPRO) AS DECIMAL(18,2)) END AS value_presented,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_municipio END AS residence_municipality,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_regiao END AS residence_region,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_microrregiao END AS residence_microregion,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_mesorregiao END AS residence_mesoregion,
        CASE WHEN f.PA_MUNPCN = '999999' THEN 'Nao informado' WHEN f.PA_MUNPCN IS NOT NULL THEN mr.nome_estado END AS residence_state,
        es.establishment,
        f._prov AS provider_municipality_code,
        mp.nome_municipio AS provider_municipality,
        mp.nome_regiao AS provider_region,
        f.source_file AS _file, f.PA_MUNPCN AS _res, f.PA_CMP AS _v
    FROM pa_raw f
    LEFT JOIN dim_procedure dp ON dp.procedure_code = f.PA_PROC_ID AND dp.version = f.PA_CMP
    LEFT JOIN dim_diagnosis dg ON dg.code = trim(f.PA_CIDPRI) AND dg.version = f.PA_CMP
    LEFT JOIN dim_occupation oc ON oc.code = f.PA_CBOCOD AND oc.version = f.PA_CMP
    LEFT JOIN dim_municipality mr ON mr.id_municipio = f._rescut
    LEFT JOIN dim_municipality mp ON mp.id_municipio = f._prov
    LEFT JOIN dim_establishment es ON es.CNES = f.PA_CODUNI
),
rd_raw AS (
    SELECT *, ANO_CMPT || CASE WHEN length(MES_CMPT) < 2 THEN lpad(MES_CMPT, 2, '0') ELSE MES_CMPT END AS _ver, CASE WHEN length(MUNIC_MOV) = 7 THEN substr(MUNIC_MOV, 1, 6) ELSE MUNIC_MOV END AS _prov, CASE WHEN length(MUNIC_RES) = 7 THEN substr(MUNIC_RES, 1, 6) ELSE MUNIC_RES END AS _rescut
    FROM approved_admissions
),
en_rd AS (
    SELECT
        'Aprovada' AS aih_status,
        _p AS processing_ym,
        make_date(CAST(substr(_p, 1, 4) AS INTEGER), CAST(substr(_p, 5, 2) AS INTEGER), 1) AS processing_date,
        CAST(substr(_p, 1, 4) AS INTEGER) AS processing_year,
        CAST(substr(_p, 5, 2) AS INTEGER) AS processing_month,
        substr(_p, 5, 2) || ' - ' || ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][CAST(substr(_p, 5, 2) AS INTEGER)] AS processing_month_label,
        f.PROC_REA AS procedure_code,
        dp.procedure_label AS procedure_label,
        dp.procedure_group AS procedure_group,
        dp.procedure_subgroup AS procedure_subgroup,
        dp.procedure_form AS procedure_form,
        dp.procedure_complexity AS procedure_complexity,
        dp.procedure_funding AS procedure_funding,
        dp.procedure_subfunding AS procedure_subfunding,
        coalesce(dg.label, '0000-Nao informado') AS diagnosis,
        CASE WHEN regexp_full_match(trim(f.VAL_TOT), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.VAL_TOT) AS DECIMAL(18,2)) END AS value_total,
        CAST(1 AS BIGINT) AS frequency,
        f.N_AIH AS aih_number,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_municipio END AS residence_municipality,
        CASE WHEN f.MUNIC_RES = '999999' THEN NULL ELSE mr.nome_regiao END AS residence_region,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_microrregiao END AS residence_microregion,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_mesorregiao END AS residence_mesoregion,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_estado END AS residence_state,
        es.establishment,
        f._prov AS provider_municipality_code,
        mp.nome_municipio AS provider_municipality,
        mp.nome_regiao AS provider_region,
        f.source_file AS _file, f.MUNIC_RES AS _res, f._ver AS _v
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(_ver), '[0-9]{4}(0[1-9]|1[0-2])') THEN trim(_ver) END AS _p FROM rd_raw) f
    LEFT JOIN dim_procedure dp ON dp.procedure_code = f.PROC_REA AND dp.version = f._ver
    LEFT JOIN dim_diagnosis dg ON dg.code = trim(f.DIAG_PRINC) AND dg.version = f._ver
    LEFT JOIN dim_municipality mr ON mr.id_municipio = f._rescut
    LEFT JOIN dim_municipality mp ON mp.id_municipio = f._prov
    LEFT JOIN dim_establishment es ON es.CNES = f.CNES
),
rj_raw AS (
    SELECT *, ANO_CMPT || CASE WHEN length(MES_CMPT) < 2 THEN lpad(MES_CMPT, 2, '0') ELSE MES_CMPT END AS _ver, CASE WHEN length(MUNIC_MOV) = 7 THEN substr(MUNIC_MOV, 1, 6) ELSE MUNIC_MOV END AS _prov, CASE WHEN length(MUNIC_RES) = 7 THEN substr(MUNIC_RES, 1, 6) ELSE MUNIC_RES END AS _rescut
    FROM rejected_admissions
),
en_rj AS (
    SELECT
        'Rejeitada' AS aih_status,
        _p AS processing_ym,
        make_date(CAST(substr(_p, 1, 4) AS INTEGER), CAST(substr(_p, 5, 2) AS INTEGER), 1) AS processing_date,
        CAST(substr(_p, 1, 4) AS INTEGER) AS processing_year,
        CAST(substr(_p, 5, 2) AS INTEGER) AS processing_month,
        substr(_p, 5, 2) || ' - ' || ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][CAST(substr(_p, 5, 2) AS INTEGER)] AS processing_month_label,
        f.PROC_REA AS procedure_code,
        dp.procedure_label AS procedure_label,
        dp.procedure_group AS procedure_group,
        dp.procedure_subgroup AS procedure_subgroup,
        dp.procedure_form AS procedure_form,
        dp.procedure_complexity AS procedure_complexity,
        dp.procedure_funding AS procedure_funding,
        dp.procedure_subfunding AS procedure_subfunding,
        coalesce(dg.label, '0000-Nao informado') AS diagnosis,
        CASE WHEN regexp_full_match(trim(f.VAL_TOT), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.VAL_TOT) AS DECIMAL(18,2)) END AS value_total,
        CAST(1 AS BIGINT) AS frequency,
        f.N_AIH AS aih_number,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_municipio END AS residence_municipality,
        CASE WHEN f.MUNIC_RES = '999999' THEN NULL ELSE mr.nome_regiao END AS residence_region,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_microrregiao END AS residence_microregion,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_mesorregiao END AS residence_mesoregion,
        CASE WHEN f.MUNIC_RES = '999999' THEN 'Nao informado' WHEN f.MUNIC_RES IS NOT NULL THEN mr.nome_estado END AS residence_state,
        es.establishment,
        f._prov AS provider_municipality_code,
        mp.nome_municipio AS provider_municipality,
        mp.nome_regiao AS provider_region,
        f.source_file AS _file, f.MUNIC_RES AS _res, f._ver AS _v
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(_ver), '[0-9]{4}(0[1-9]|1[0-2])') THEN trim(_ver) END AS _p FROM rj_raw) f
    LEFT JOIN dim_procedure dp ON dp.procedure_code = f.PROC_REA AND dp.version = f._ver
    LEFT JOIN dim_diagnosis dg ON dg.code = trim(f.DIAG_PRINC) AND dg.version = f._ver
    LEFT JOIN dim_municipality mr ON mr.id_municipio = f._rescut
    LEFT JOIN dim_municipality mp ON mp.id_municipio = f._prov
    LEFT JOIN dim_establishment es ON es.CNES = f.CNES
),
sp_raw AS (
    SELECT *, SP_AA || CASE WHEN length(SP_MM) < 2 THEN lpad(SP_MM, 2, '0') ELSE SP_MM END AS _ver, CASE WHEN length(SP_M_HOSP) = 7 THEN substr(SP_M_HOSP, 1, 6) ELSE SP_M_HOSP END AS _prov, CASE WHEN length(SP_M_PAC) = 7 THEN substr(SP_M_PAC, 1, 6) ELSE SP_M_PAC END AS _rescut
    FROM professional_services
),
en_sp AS (
    SELECT
        CASE WHEN regexp_full_match(f.SP_DTINTER, '[0-9]{8}') THEN CAST(try_strptime(f.SP_DTINTER, '%Y%m%d') AS DATE) END
            AS admission_date,
        substr(f.SP_DTINTER, 5, 2) || '-' || substr(f.SP_DTINTER, 1, 4) AS admission_my,
        substr(f.SP_DTINTER, 1, 6) AS admission_ym,
        CASE WHEN regexp_full_match(substr(f.SP_DTINTER, 1, 4), '[0-9]+') THEN CAST(substr(f.SP_DTINTER, 1, 4) AS INTEGER) END
            AS admission_year,
        CASE WHEN regexp_full_match(substr(f.SP_DTINTER, 5, 2), '[0-9]+') THEN CAST(substr(f.SP_DTINTER, 5, 2) AS INTEGER) END
            AS admission_month,
        substr(_p, 5, 2) || '-' || substr(_p, 1, 4) AS processing_my,
        _p AS processing_ym,
        CAST(substr(_p, 1, 4) AS INTEGER) AS processing_year,
        CAST(substr(_p, 5, 2) AS INTEGER) AS processing_month,
        substr(_p, 5, 2) || ' - ' || ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][CAST(substr(_p, 5, 2) AS INTEGER)] AS processing_month_label,
        CASE WHEN regexp_full_match(trim(f.SP_QT_PROC), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(f.SP_QT_PROC) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f.SP_QT_PROC) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(f.SP_QT_PROC) AS DECIMAL(38,18)) AS BIGINT) END AS qty_approved,
        CASE WHEN regexp_full_match(trim(f.SP_VALATO), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f.SP_VALATO) AS DECIMAL(18,2)) END AS value_approved,
        CASE WHEN regexp_full_match(trim(f.SP_QTD_ATO), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(f.SP_QTD_ATO) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f.SP_QTD_ATO) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(f.SP_QTD_ATO) AS DECIMAL(38,18)) AS BIGINT) END AS qty_acts,
        CASE WHEN regexp_full_match(trim(f.SP_U_AIH), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(f.SP_U_AIH) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(f.SP_U_AIH) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(f.SP_U_AIH) AS DECIMAL(38,18)) AS BIGINT) END AS frequency,
        f.SP_NAIH AS aih_number,
        f.SP_PROCREA AS procedure_code,
        dp.procedure_label AS procedure_label,
        dp.procedure_group AS procedure_group,
        dp.procedure_subgroup AS procedure_subgroup,
        dp.procedure_form AS procedure_form,
        dp.procedure_complexity AS procedure_complexity,
        dp.procedure_funding AS procedure_funding,
        dp.procedure_subfunding AS procedure_subfunding,
        f.SP_ATOPROF AS secondary_code,
        ds.procedure_label AS secondary_label,
        ds.procedure_group AS secondary_group,
        ds.procedure_subgroup AS secondary_subgroup,
        ds.procedure_form AS secondary_form,
        ds.procedure_complexity AS secondary_complexity,
        ds.procedure_funding AS secondary_funding,
        ds.procedure_subfunding AS secondary_subfunding,
        CASE f.IN_TP_VAL WHEN '1' THEN 'Servico Hospitalar' WHEN '2' THEN 'Servico Profissional' END AS value_type,
        oc.label AS occupation,
        coalesce(dg.label, '0000-Nao informado') AS diagnosis,
        mr.nome_municipio AS residence_municipality,
        mr.nome_regiao AS residence_region,
        mr.nome_microrregiao AS residence_microregion,
        mr.nome_mesorregiao AS residence_mesoregion,
        mr.nome_estado AS residence_state,
        es.establishment,
        f._prov AS provider_municipality_code,
        mp.nome_municipio AS provider_municipality,
        mp.nome_regiao AS provider_region,
        f.source_file AS _file, f.SP_M_PAC AS _res, f._ver AS _v
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(_ver), '[0-9]{4}(0[1-9]|1[0-2])') THEN trim(_ver) END AS _p FROM sp_raw) f
    LEFT JOIN dim_procedure dp ON dp.procedure_code = f.SP_PROCREA AND dp.version = f._ver
    LEFT JOIN dim_procedure ds ON ds.procedure_code = f.SP_ATOPROF AND ds.version = f._ver
    LEFT JOIN dim_diagnosis dg ON dg.code = trim(f.SP_CIDPRI) AND dg.version = f._ver
    LEFT JOIN dim_occupation oc ON oc.code = f.SP_PF_CBO AND oc.version = f._ver
    LEFT JOIN dim_municipality mr ON mr.id_municipio = f._rescut
    LEFT JOIN dim_municipality mp ON mp.id_municipio = f._prov
    LEFT JOIN dim_establishment es ON es.CNES = f.SP_CNES
),
