SELECT CASE WHEN regexp_full_match(trim(PA_QTDAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(PA_QTDAPR) AS DECIMAL(38,18)) AS BIGINT) END AS PA_QTDAPR,
       CASE WHEN regexp_full_match(trim(PA_QTDPRO), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(PA_QTDPRO) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(PA_QTDPRO) AS DECIMAL(38,18))) THEN CAST(TRY_CAST(trim(PA_QTDPRO) AS DECIMAL(38,18)) AS BIGINT) END AS PA_QTDPRO,
       CASE WHEN regexp_full_match(trim(PA_VALAPR), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(PA_VALAPR) AS DECIMAL(18,2)) END AS PA_VALAPR,
       CASE WHEN regexp_full_match(trim(PA_VALPRO), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(PA_VALPRO) AS DECIMAL(18,2)) END AS PA_VALPRO
FROM outpatient_production
