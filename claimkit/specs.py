"""Fixed vocabulary of the billing data: labels, file names and column sets.

Everything here is plain data. Values that must match the published
reports exactly (month names, enum labels, display headers) are written out
in full, in their natural order.
"""

from __future__ import annotations

# Portuguese month names, January to December, used in 'MM - Name' labels.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Outpatient record instrument (PA_DOCORIG) code -> label.
RECORD_INSTRUMENT_LABELS = {
    "C": "BPA - Consolidado",
    "I": "BPA - Individualizado",
    "P": "APAC - Procedimento Principal",
    "S": "APAC - Procedimento Secundario",
}

# Professional-service value type (IN_TP_VAL) code -> label.
VALUE_TYPE_LABELS = {
    "1": "Servico Hospitalar",
    "2": "Servico Profissional",
}

# Procedure complexity (TP_COMPLEXIDADE) code -> label.
COMPLEXITY_LABELS = {
    "0": "0-Não se Aplica",
    "1": "1-Atenção Básica",
    "2": "2-Média Complexidade",
    "3": "3-Alta Complexidade",
}

# Sub-funding label used when a procedure has no rubric, by funding code.
SUBFUNDING_FALLBACK_LABELS = {
    "01": "Atenção Básica (PAB)",
    "06": "Média e Alta Complexidade (MAC)",
    "07": "Vigilância em Saúde",
}

# Label given to claims whose diagnosis has no match in its month.
DIAGNOSIS_DEFAULT = "0000-Nao informado"

# Residence code meaning "unknown", and the name the reports give it.
UNKNOWN_RESIDENCE_CODE = "999999"
UNKNOWN_RESIDENCE_NAME = "Nao informado"

# The eight code tables of a monthly snapshot archive; each ships as
# <name>.txt (fixed-width data) and <name>_layout.txt (field positions).
SNAPSHOT_TABLES = (
    "tb_procedimento",
    "tb_grupo",
    "tb_sub_grupo",
    "tb_forma_organizacao",
    "tb_financiamento",
    "tb_rubrica",
    "tb_ocupacao",
    "tb_cid",
)
SNAPSHOT_MEMBERS = tuple(
    member for table in SNAPSHOT_TABLES for member in (f"{table}.txt", f"{table}_layout.txt")
)

# The 27 federative units (26 states and the Federal District), by
# abbreviation, in alphabetical order.
STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# Registry file types that exist on the publisher's site; only ST is read.
REGISTRY_TYPES = ("ST", "LT", "HB", "EQ")

# Number of federative units (26 states and the Federal District).
STATE_COUNT = 27

# Columns each claim family must carry (raw text, as decoded from the files).
REQUIRED_COLUMNS = {
    "PA": (
        "PA_CODUNI", "PA_UFMUN", "PA_MUNPCN", "PA_MVM", "PA_CMP", "PA_PROC_ID",
        "PA_CIDPRI", "PA_CBOCOD", "PA_DOCORIG", "PA_QTDAPR", "PA_QTDPRO",
        "PA_VALAPR", "PA_VALPRO",
    ),
    "RD": (
        "CNES", "MUNIC_MOV", "MUNIC_RES", "ANO_CMPT", "MES_CMPT", "N_AIH",
        "PROC_REA", "DIAG_PRINC", "VAL_TOT",
    ),
    "RJ": (
        "CNES", "MUNIC_MOV", "MUNIC_RES", "ANO_CMPT", "MES_CMPT", "N_AIH",
        "PROC_REA", "DIAG_PRINC", "VAL_TOT",
    ),
    "SP": (
        "SP_CNES", "SP_M_HOSP", "SP_M_PAC", "SP_AA", "SP_MM", "SP_DTINTER",
        "SP_NAIH", "SP_PROCREA", "SP_ATOPROF", "SP_CIDPRI", "SP_PF_CBO",
        "IN_TP_VAL", "SP_QT_PROC", "SP_QTD_ATO", "SP_U_AIH", "SP_VALATO",
    ),
}

# Provider municipality and establishment columns of each family: the scope
# filter columns of the reports.
PROVIDER_COLUMNS = {
    "PA": ("PA_UFMUN", "PA_CODUNI"),
    "RD": ("MUNIC_MOV", "CNES"),
    "RJ": ("MUNIC_MOV", "CNES"),
    "SP": ("SP_M_HOSP", "SP_CNES"),
}

# Name of the CSV folder each family's report is written to.
CSV_NAMES = {
    "PA": "outputSIA",
    "RD": "outputSIH_RD",
    "RJ": "outputSIH_RJ",
    "SP": "outputSIH_SP",
}

# Engine columns of each report, in output order.
OUTPATIENT_COLUMNS = (
    "service_date", "service_year", "service_month", "service_month_label", "service_ym",
    "processing_ym", "processing_date", "processing_year", "processing_month",
    "processing_month_label", "diagnosis", "procedure_code", "procedure_label",
    "procedure_group", "procedure_subgroup", "procedure_form", "procedure_complexity",
    "procedure_funding", "procedure_subfunding", "occupation", "record_instrument",
    "frequency", "qty_presented", "value_approved", "value_presented",
    "residence_municipality", "residence_region", "residence_microregion",
    "residence_mesoregion", "residence_state", "establishment",
    "provider_municipality_code", "provider_municipality", "provider_region",
)

ADMISSION_COLUMNS = (
    "aih_status", "processing_ym", "processing_date", "processing_year", "processing_month",
    "processing_month_label", "procedure_code", "procedure_label", "procedure_group",
    "procedure_subgroup", "procedure_form", "procedure_complexity", "procedure_funding",
    "procedure_subfunding", "diagnosis", "value_total", "frequency", "aih_number",
    "residence_municipality", "residence_region", "residence_microregion",
    "residence_mesoregion", "residence_state", "establishment",
    "provider_municipality_code", "provider_municipality", "provider_region",
)

SERVICE_COLUMNS = (
    "admission_date", "admission_my", "admission_ym", "admission_year", "admission_month",
    "processing_my", "processing_ym", "processing_year", "processing_month",
    "processing_month_label", "qty_approved", "value_approved", "qty_acts", "frequency",
    "aih_number", "procedure_code", "procedure_label", "procedure_group",
    "procedure_subgroup", "procedure_form", "procedure_complexity", "procedure_funding",
    "procedure_subfunding", "secondary_code", "secondary_label", "secondary_group",
    "secondary_subgroup", "secondary_form", "secondary_complexity", "secondary_funding",
    "secondary_subfunding", "value_type", "occupation", "diagnosis",
    "residence_municipality", "residence_region", "residence_microregion",
    "residence_mesoregion", "residence_state", "establishment",
    "provider_municipality_code", "provider_municipality", "provider_region",
)

REPORT_COLUMNS = {
    "PA": OUTPATIENT_COLUMNS,
    "RD": ADMISSION_COLUMNS,
    "RJ": ADMISSION_COLUMNS,
    "SP": SERVICE_COLUMNS,
}

# The seven procedure label columns a procedure lookup adds.
PROCEDURE_LABEL_FIELDS = (
    "label", "group", "subgroup", "form", "complexity", "funding", "subfunding",
)

# Display headers of the published reports (engine column -> header), in the
# published column order. "Mobirdade" is the spelling the reports use.
OUTPATIENT_HEADERS = {
    "service_date": "Mes/Ano de Atendimento",
    "service_year": "Ano de Atendimento",
    "service_month": "Mes de Atendimento (Numero)",
    "service_month_label": "Mes de Atendimento",
    "service_ym": "Ano/Mes de Atendimento",
    "processing_ym": "Ano/Mes de Processamento",
    "processing_date": "Mes/Ano de Processamento",
    "processing_year": "Ano de Processamento",
    "processing_month": "Mes de Processamento (Numero)",
    "processing_month_label": "Mes de Processamento",
    "diagnosis": "Nome da Morbidade (CID)",
    "procedure_code": "CO Procedimentos realizados",
    "procedure_label": "Procedimentos realizados",
    "procedure_group": "Grupo de Procedimentos",
    "procedure_subgroup": "SubGrupo de Procedimentos",
    "procedure_form": "Forma de organizacao",
    "procedure_funding": "Tipo de Financiamento",
    "procedure_subfunding": "TipoFin/Subtipo Financiamento",
    "occupation": "Profissional-CBO",
    "record_instrument": "Instrumento de registro",
    "procedure_complexity": "Complexidade Procedimento",
    "frequency": "Frequencia",
    "qty_presented": "Quantidade Apresentada",
    "value_approved": "Valor Aprovado",
    "value_presented": "Valor Apresentado",
    "residence_municipality": "Municipio Residencia",
    "residence_region": "Regiao Residencia",
    "residence_microregion": "Micro IBGE Residencia",
    "residence_mesoregion": "Meso IBGE Residencia",
    "residence_state": "Estado Residencia",
    "establishment": "Estabelecimento CNES",
    "provider_municipality_code": "Cod do Municipio do Estabelecimento",
    "provider_municipality": "Municipio do Estabelecimento",
    "provider_region": "Regiao do Estabelecimento",
}

ADMISSION_HEADERS = {
    "aih_status": "Situacao da AIH",
    "processing_year": "Ano processamento",
    "processing_month": "Mes processamento (Numero)",
    "processing_month_label": "Mes processamento",
    "processing_date": "Mes/Ano processamento",
    "processing_ym": "Ano/Mes processamento",
    "procedure_code": "CO Procedimentos realizados",
    "procedure_label": "Procedimentos realizados",
    "procedure_group": "Grupo de Procedimentos",
    "procedure_subgroup": "SubGrupo de Procedimentos",
    "procedure_form": "Forma de organizacao",
    "procedure_complexity": "Complexidade do Procedimento",
    "procedure_funding": "Financiamento",
    "procedure_subfunding": "SubTp FAEC",
    "diagnosis": "Nome da Mobirdade (CID)",
    "value_total": "Valor Total",
    "frequency": "Frequencia",
    "aih_number": "Sequencial",
    "residence_municipality": "Municipio de Residencia",
    "residence_region": "Regiao Residencia",
    "residence_state": "Estado de Residencia",
    "residence_mesoregion": "Mesorregiao IBGE de Resid.",
    "residence_microregion": "Microrregiao IBGE de Resid.",
    "establishment": "Hospital (CNES)",
    "provider_municipality_code": "Cod do Municipio do Estabelecimento",
    "provider_municipality": "Municipio do Estabelecimento",
    "provider_region": "Regiao do Estabelecimento",
}

SERVICE_HEADERS = {
    "admission_date": "Data Internacao",
    "admission_my": "Mes/Ano Internacao",
    "admission_ym": "Ano/Mes Internacao",
    "admission_year": "Ano Internacao",
    "admission_month": "Mes Internacao",
    "processing_my": "Mes/Ano Processamento",
    "processing_ym": "Ano/Mes Processamento",
    "processing_year": "Ano Processamento",
    "processing_month": "Mes Processamento (Numero)",
    "processing_month_label": "Mes Processamento",
    "qty_approved": "Quantidade Aprovada",
    "value_approved": "Valor Aprovado",
    "qty_acts": "Quantidade de Ato",
    "frequency": "Frequencia",
    "aih_number": "No da AIH",
    "procedure_code": "CO Procedimentos realizados",
    "procedure_label": "Procedimentos realizados",
    "procedure_group": "Grupo de Procedimentos",
    "procedure_subgroup": "SubGrupo de Procedimentos",
    "procedure_form": "Forma de organizacao",
    "procedure_complexity": "Complexidade do Procedimento",
    "procedure_funding": "Financiamento",
    "procedure_subfunding": "SubTp FAEC",
    "secondary_code": "CO Procedimentos Secundarios",
    "secondary_label": "Procedimentos Secundarios",
    "secondary_group": "Grupo Proc. Secundario",
    "secondary_subgroup": "Sub-grupo Proc. Secundario",
    "secondary_form": "Forma de organizacao Secundaria",
    "secondary_complexity": "Complexidade do ato profissional",
    "secondary_funding": "Tipo de financiamento do ato profissional",
    "secondary_subfunding": "Subtipo FAEC do ato profissional",
    "value_type": "Tipo de Valor",
    "occupation": "Ocupacao",
    "diagnosis": "Nome da Mobirdade (CID)",
    "residence_municipality": "Municipio Residencia",
    "residence_region": "Regiao Residencia",
    "residence_microregion": "Microrregião IBGE de Residência",
    "residence_mesoregion": "Mesorregião IBGE de Residência",
    "residence_state": "Estado Residencia",
    "establishment": "Estabelecimento CNES",
    "provider_municipality_code": "Cod do Municipio do Estabelecimento",
    "provider_municipality": "Municipio do Estabelecimento",
    "provider_region": "Regiao do Estabelecimento",
}

DISPLAY_HEADERS = {
    "PA": OUTPATIENT_HEADERS,
    "RD": ADMISSION_HEADERS,
    "RJ": ADMISSION_HEADERS,
    "SP": SERVICE_HEADERS,
}
