"""Schemas for the inputs, the alarm message and the two serving tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES = BinaryType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


def _build_string_schema(*names: str) -> StructType:
    return build_schema(**dict.fromkeys(names, TEXT))


# Station register fields, in the column order of the source files.
REGISTER_SCHEMA = _build_string_schema(
    "prestadora",
    "cnpj",
    "numero_estacao",
    "tipo_estacao",
    "uf",
    "codigo_uf",
    "municipio",
    "codigo_municipio",
    "logradouro",
    "latitude",
    "longitude",
    "freq_inicial_mhz",
    "freq_final_mhz",
    "azimute",
    "emissao",
)

GAUGES_SCHEMA = _build_string_schema(
    "codigo_posto", "uf", "municipio", "latitude", "longitude", "altitude_m"
)

READINGS_SCHEMA = _build_string_schema(
    "codigo_posto",
    "uf",
    "municipio",
    "data_utc",
    "hora_utc",
    "chuva_mm_raw",
    "pressao_hpa",
    "temperatura_c",
    "umidade_pct",
    "rajada_ms",
)

RAW_FILES_SCHEMA = build_schema(file_name=TEXT, modified_at=TIME, content=BYTES)

OUTAGES_SCHEMA = build_schema(
    numero_estacao=TEXT,
    prestadora=TEXT,
    municipio=TEXT,
    uf=TEXT,
    timestamp_queda=TIME,
    chuva_mm_no_momento=DOUBLE,
    duracao_minutos=INT,
)

MESSAGES_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=TEXT,
    msg_key=BYTES,
    msg_value=BYTES,
    msg_timestamp=TIME,
    msg_timestamp_type=INT,
)
MESSAGE_KEY = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_timestamp", *MESSAGE_KEY)

# Wire format of an alarm's JSON body; both timestamps are ISO 8601 strings.
ALARM_BODY_SCHEMA = build_schema(
    id_alarme=TEXT,
    numero_estacao=TEXT,
    prestadora=TEXT,
    municipio=TEXT,
    uf=TEXT,
    tipo_alarme=TEXT,
    timestamp_evento=TEXT,
    chuva_mm_no_momento=DOUBLE,
    duracao_estimada_minutos=INT,
    timestamp_publicacao=TEXT,
)
POWER_FAILURE = "FALTA_ENERGIA"


@dataclass(frozen=True)
class TableSpec:
    """Columns and constraints of a serving table, whether stored in a database or a directory.

    ``stamp`` names the write timestamp column, and ``time_column`` the column used to partition reads.
    """

    name: str
    content: StructType
    stamp: str
    key: tuple[str, ...]
    time_column: str
    required: tuple[str, ...]
    max_lengths: Mapping[str, int]
    indexes: tuple[tuple[str, ...], ...]
    replaced_whole: bool = False

    @property
    def schema(self) -> StructType:
        """The full schema: the content columns followed by the write timestamp."""
        return extend_schema(self.content, **{self.stamp: TIME})


# Names, columns, keys, length limits and indexes of the two serving tables.
EVENTS_SPEC = TableSpec(
    name="eventos_energia",
    content=build_schema(
        id_alarme=TEXT,
        numero_estacao=TEXT,
        prestadora=TEXT,
        municipio=TEXT,
        uf=TEXT,
        tipo_alarme=TEXT,
        timestamp_evento=TIME,
        timestamp_fim_estimado=TIME,
        chuva_mm_no_momento=DOUBLE,
        duracao_estimada_minutos=INT,
        timestamp_publicacao=TIME,
    ),
    stamp="inserido_em",
    key=("id_alarme",),
    time_column="timestamp_evento",
    required=("id_alarme", "numero_estacao", "timestamp_evento"),
    max_lengths={
        "id_alarme": 36,
        "numero_estacao": 20,
        "prestadora": 200,
        "municipio": 200,
        "uf": 2,
        "tipo_alarme": 50,
    },
    indexes=(("municipio", "uf"), ("timestamp_evento",), ("numero_estacao",)),
)

ROLLUP_SPEC = TableSpec(
    name="alarmes_agregados_municipio",
    content=build_schema(
        janela_inicio=TIME,
        janela_fim=TIME,
        municipio=TEXT,
        uf=TEXT,
        erbs_afetadas=LONG,
        total_alarmes=LONG,
        duracao_media_minutos=DOUBLE,
        chuva_maxima_mm=DOUBLE,
    ),
    stamp="atualizado_em",
    key=("janela_inicio", "municipio", "uf"),
    time_column="janela_inicio",
    replaced_whole=True,
    required=("janela_inicio", "janela_fim", "municipio", "uf"),
    max_lengths={"municipio": 200, "uf": 2},
    indexes=(("janela_inicio",),),
)

# Schemas of the tables in a data directory, which the built-in queries read.
DATASET_SCHEMAS = {
    "alarm_history": EVENTS_SPEC.schema,
    "alarm_messages": MESSAGES_SCHEMA,
    "outage_records": OUTAGES_SCHEMA,
    "rain_files": RAW_FILES_SCHEMA,
    "rain_gauges": GAUGES_SCHEMA,
    "rain_readings": READINGS_SCHEMA,
    "register_files": RAW_FILES_SCHEMA,
    "station_register": REGISTER_SCHEMA,
}
