"""Parse raw register files: semicolon-separated records under one header line whose column names vary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    from_csv,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    when,
)

from stormcell.functions.text import empty_as_null
from stormcell.schemas import REGISTER_SCHEMA
from stormcell.sources.raw_files import RawFiles, explode_lines

_CSV_OPTIONS = {"sep": ";", "escape": '"', "mode": "PERMISSIVE"}


def parse_register_files(files: RawFiles) -> DataFrame:
    """Parse the accepted files into one row per record, with ``file_name`` and the register fields as strings.

    Fields are mapped by position. Empty or missing fields become null and extra fields are dropped. Only the few
    lines containing quotes need the CSV parser; splitting the rest is several times faster.
    """
    line = col("line")
    lines_df = explode_lines(
        files.chunks(head_lines=1).where(_rejection_reason().isNull()), files.encoding
    )
    split_cols = [
        empty_as_null(get("fields", position)).alias(name)
        for position, name in enumerate(REGISTER_SCHEMA.names)
    ]
    csv_record = from_csv(line, REGISTER_SCHEMA.simpleString(), _CSV_OPTIONS)
    record = when(line.contains('"'), csv_record).otherwise(struct(*split_cols))
    return lines_df.withColumn("fields", split(line, ";")).select(
        "file_name", inline(array(record))
    )


def get_accepted_register_files(files: RawFiles) -> DataFrame:
    """Return the ``file_name`` of each file with the expected column count, whether or not it has records."""
    return (
        files.heads(head_lines=1)
        .where(_rejection_reason().isNull())
        .select("file_name")
    )


def get_rejected_register_files(files: RawFiles) -> DataFrame:
    """Return the ``file_name`` and ``reason`` of each file whose columns would be misaligned if read by position."""
    validated_df = files.heads(head_lines=1).select(
        "file_name", _rejection_reason().alias("reason")
    )
    return validated_df.where(col("reason").isNotNull())


def _rejection_reason() -> Column:
    header = coalesce(get("head", 0), lit(""))
    field_count = size(split(regexp_replace(header, '"[^"]*"', ""), ";"))
    return when(trim(header) == "", "no header").when(
        field_count != len(REGISTER_SCHEMA),
        format_string(f"header has %d fields, not {len(REGISTER_SCHEMA)}", field_count),
    )
