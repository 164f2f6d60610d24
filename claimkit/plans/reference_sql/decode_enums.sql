SELECT SP_NAIH, IN_TP_VAL,
       CASE IN_TP_VAL WHEN '1' THEN 'Servico Hospitalar' WHEN '2' THEN 'Servico Profissional' END AS value_type
FROM professional_services
