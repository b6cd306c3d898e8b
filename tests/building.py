"""Builders for small test inputs. All stations, operators and alarms are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormcell import schemas

REGISTER_HEADER = ";".join(f"Campo {number}" for number in range(1, 16))

_id_counter = count(1)


def feb(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, microsecond: int = 0
) -> datetime:
    """Return a naive UTC datetime in February 2026."""
    return datetime(2026, 2, day, hour, minute, second, microsecond)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from the given rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def register_row(station: str | None = "1", **fields: str | None) -> dict:
    return {
        "prestadora": "Alfa",
        "numero_estacao": station,
        "uf": "MG",
        "municipio": "Juiz de Fora",
    } | fields


def reading(
    hour: datetime, raw_rain_mm: str | None, gauge: str = "G1", **fields: str | None
) -> dict:
    return {
        "codigo_posto": gauge,
        "uf": "MG",
        "municipio": "JUIZ DE FORA",
        "data_utc": f"{hour:%Y/%m/%d}",
        "hora_utc": f"{hour:%H}00 UTC",
        "chuva_mm_raw": raw_rain_mm,
    } | fields


def outage(
    station: str | None = "1", start: datetime | None = feb(23, 14), **fields: object
) -> dict:
    return {
        "numero_estacao": station,
        "prestadora": "Alfa",
        "municipio": "Juiz de Fora",
        "uf": "MG",
        "timestamp_queda": start,
        "chuva_mm_no_momento": 31.5,
        "duracao_minutos": 90,
    } | fields


def event(
    station: str | None = "1",
    start: datetime | None = feb(10),
    minutes: object = 30,
    **fields,
) -> dict:
    """Build an event table row, generating a unique alarm ID unless one is given."""
    return {
        "id_alarme": f"alarm-{next(_id_counter):06d}",
        "numero_estacao": station,
        "prestadora": "Alfa",
        "municipio": "Juiz de Fora",
        "uf": "MG",
        "tipo_alarme": schemas.POWER_FAILURE,
        "timestamp_evento": start,
        "chuva_mm_no_momento": 0.0,
        "duracao_estimada_minutos": minutes,
        "timestamp_publicacao": start,
    } | fields


def make_alarm_body(*args, **fields) -> bytes:
    """Build an alarm with ``event`` and serialize it as a JSON message body."""
    return json.dumps(event(*args, **fields), default=datetime.isoformat).encode()


def message(value: bytes | None, **fields: object) -> dict:
    """Build a message row with an auto-incrementing offset, unless one is given."""
    return {
        "msg_offset": next(_id_counter),
        "msg_partition": 0,
        "topic": "alarms",
        "msg_value": value,
        "msg_timestamp": feb(20),
        "msg_timestamp_type": 0,
    } | fields


def make_raw_file(name: str, text: str, modified_at: datetime = feb(1)) -> dict:
    return {
        "file_name": name,
        "modified_at": modified_at,
        "content": text.encode("cp1252"),
    }


def register_text(*rows: Mapping) -> str:
    """Build the CSV content of a station register file."""
    lines = [
        ";".join(row.get(name) or "" for name in schemas.REGISTER_SCHEMA.names)
        for row in rows
    ]
    return "\r\n".join([REGISTER_HEADER, *lines])


def gauge_text(
    *readings: Mapping, gauge: str = "G1", municipio: str = "JUIZ DE FORA"
) -> str:
    """Build the CSV content of a rain gauge file."""
    preamble = [
        "REDE:;X",
        "UF:;MG",
        f"MUNICÍPIO:;{municipio}",
        f"CÓDIGO:;{gauge}",
        *["OUTRO:;1"] * 4,
    ]
    lines = [
        ";".join(row[name] or "" for name in ("data_utc", "hora_utc", "chuva_mm_raw"))
        + ";1" * 16
        for row in readings
    ]
    return "\n".join([*preamble, "Data;Hora UTC;Chuva (mm)", *lines, ""])


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every dataset table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
