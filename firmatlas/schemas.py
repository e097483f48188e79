"""Schemas for the input tables and the published table.

All raw fields are strings. Schema inference would drop leading zeros and give inconsistent types across files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 30 fields of an establishment record, in file order.
REGISTRY_FIELDS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao",
    "motivo_situacao",
    "cidade_exterior",
    "pais",
    "data_inicio",
    "cnae_principal",
    "cnae_secundario",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "cod_mun_rfb",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "email",
    "situacao_especial",
    "data_situacao_especial",
)

# Fields required for selection and enrichment.
SELECTION_FIELDS = (
    "cnpj_basico",
    "situacao_cadastral",
    "cnae_principal",
    "cnae_secundario",
    "uf",
    "cod_mun_rfb",
)
SILVER_COLUMNS = (
    "cnpj_basico",
    "cnae_principal",
    "cnae_secundario",
    "uf",
    "cod_mun_rfb",
    "mes_competencia",
)
GEOGRAPHY_COLUMNS = ("nome_municipio", "codigo_ibge_7", "area_km2")

# A site is one establishment of a company.
SITE_KEY = ("cnpj_basico", "cnpj_ordem")

# Lineage columns that locate a record in the zipped dumps. Also the sort key within a month.
ARCHIVE_ORIGIN = ("file_path", "member_no", "record_no")

# The columns of an exported CSV extract. All but the secondary activities are required.
EXTRACT_COLUMNS = (
    "CNPJ_BASICO",
    "CNAE_PRINCIPAL",
    "CNAE_SECUNDARIO",
    "COD_MUN_RFB",
    "NOME_MUN_RFB_OFICIAL",
    "COD_IBGE_7",
    "AREA_KM2",
)
REQUIRED_EXTRACT_COLUMNS = tuple(
    name for name in EXTRACT_COLUMNS if name != "CNAE_SECUNDARIO"
)


def text_schema(*names: str, **type_overrides: DataType) -> StructType:
    """Build a schema from column names, using ``StringType`` unless overridden by keyword."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


RECORD_SCHEMA = text_schema(
    "record_id",
    "source_path",
    "loaded_at",
    *REGISTRY_FIELDS,
    record_id=LongType(),
    loaded_at=TimestampType(),
)
FILE_TABLE_SCHEMA = text_schema("file_path", "content", content=BinaryType())
MUNICIPALITY_SCHEMA = text_schema("cod_mun_rfb", "nome_mun_rfb")
OFFICIAL_SCHEMA = text_schema(
    "cd_mun", "nm_mun", "nm_uf_sigla", "ar_mun_2025", ar_mun_2025=DoubleType()
)
EXCEPTION_SCHEMA = text_schema(
    "cod_mun_rfb", "uf_rfb", "codigo_ibge_7", "uf_ibge", "nome_municipio_ibge"
)
DECISION_SCHEMA = text_schema(
    *("decision_id", "review_round", "cod_mun_rfb", "cd_mun", "accepted"),
    decision_id=LongType(),
    review_round=IntegerType(),
    accepted=BooleanType(),
)

PUBLISHED_COLUMNS = (
    "cnpj_completo",
    "cnae_principal",
    "cnae_secundario",
    "uf",
    "nome_municipio",
    "codigo_ibge_7",
    "mes_competencia",
)
PUBLISHED_SCHEMA = text_schema(*PUBLISHED_COLUMNS, codigo_ibge_7=IntegerType())

# Older exports have the published columns, all as strings.
EXPORT_SCHEMA = text_schema(*PUBLISHED_COLUMNS)
