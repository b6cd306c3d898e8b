"""JSON serialization and deserialization of alarms. Decoding supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    isnan,
    isnull,
    least,
    lit,
    min_by,
    regexp_replace,
    sequence,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from stormcell.functions.columns import pushdown_barrier, finite_or_null
from stormcell.functions.text import name_uuid
from stormcell.functions.times import (
    ISO_UTC_FORMAT,
    minutes_interval,
    parse_iso,
    utc_now,
)
from stormcell.scaling.joins import repartition_for_fanout
from stormcell.schemas import (
    ALARM_BODY_SCHEMA,
    ARRIVAL_ORDER,
    EVENTS_SPEC,
    OUTAGES_SCHEMA,
    POWER_FAILURE,
    TEXT,
    extend_schema,
)

REQUIRED_OUTAGE_COLUMNS = ("numero_estacao", "timestamp_queda", "duracao_minutos")
JSON_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

_VALID_STRINGS_PATTERN = rf'\A[^"]*+(?:"{JSON_STRING_CONTENT}"[^"]*+)*+\z'
_NEXT_UNQUOTED_VALUE_PATTERN = (
    rf'\G((?:[\s{{}}\[\],:]++|"{JSON_STRING_CONTENT}")*+)([^\s{{}}\[\],:"]++)'
)
_NORMALIZED_NUMBER_PATTERN = r'\A(?:0|-?\d++\.\d++(?:E-?\d++)?|"NaN"|"-?Infinity")\z'
_SENTINEL_FIELD = "_seal"
_RAIN_FIELD = "chuva_mm_no_momento"
_TIMESTAMP_FIELDS = ("timestamp_evento", "timestamp_publicacao")
_END_TIME_FIELD = "timestamp_fim_estimado"
_END_TIME_INPUT_FIELDS = ("timestamp_evento", "duracao_estimada_minutos")
_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": ISO_UTC_FORMAT}


def decode_alarms(
    messages: DataFrame, *fields: str, keep: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Decode each message into one row of typed alarm fields, passing through the ``keep`` columns.

    ``fields`` defaults to the event table's fields; when specified, the remaining fields aren't parsed.
    It may also include ``broken``, which flags bodies that aren't JSON objects. Missing or malformed fields
    become null without affecting the others, so a bad message can't fail the job.
    """
    fields = fields or EVENTS_SPEC.content.names
    required_fields = {
        *fields,
        *(_END_TIME_INPUT_FIELDS if _END_TIME_FIELD in fields else ()),
    }
    read_schema = StructType(
        [field for field in ALARM_BODY_SCHEMA if field.name in required_fields]
    )
    end_time = col("timestamp_evento") + minutes_interval(
        col("duracao_estimada_minutos")
    )
    return (
        with_parsed_json(messages, "_body", decode_body(), read_schema)
        .select(
            *keep,
            isnull("_body").alias("broken"),
            *(_typed_field(name).alias(name) for name in read_schema.names),
        )
        .select(*keep, pushdown_barrier("broken", *read_schema.names))
        .select(
            *keep,
            *(
                end_time.alias(_END_TIME_FIELD) if name == _END_TIME_FIELD else name
                for name in fields
            ),
        )
    )


def deduplicate_alarms(alarms: DataFrame) -> DataFrame:
    """Keep the first arrival per alarm ID and drop the arrival-order columns. Expects decoded alarms with an ID."""
    fields = [
        name for name in alarms.columns if name not in ("id_alarme", *ARRIVAL_ORDER)
    ]
    first_arrival = min_by(struct(*fields), struct(*ARRIVAL_ORDER))
    return (
        alarms.groupBy("id_alarme")
        .agg(first_arrival.alias("first"))
        .select("id_alarme", "first.*")
    )


def outages_to_alarms(outages: DataFrame, copies_per_task: int = 100_000) -> DataFrame:
    """Convert each outage record to an alarm, using the current time as its publish timestamp.

    The ID is derived from the record's contents and its index among identical records. Duplicate records therefore
    remain separate alarms, while republishing the same input yields the same IDs so consumers can deduplicate.
    """
    uuid_input = to_json(struct(*OUTAGES_SCHEMA.names, "copy"), _WRITE_OPTIONS)
    return _number_duplicates(
        outages.select(*OUTAGES_SCHEMA.names), copies_per_task
    ).select(
        name_uuid(uuid_input).alias("id_alarme"),
        "numero_estacao",
        "prestadora",
        "municipio",
        "uf",
        lit(POWER_FAILURE).alias("tipo_alarme"),
        col("timestamp_queda").alias("timestamp_evento"),
        finite_or_null(col(_RAIN_FIELD)).alias(_RAIN_FIELD),
        col("duracao_minutos").alias("duracao_estimada_minutos"),
        utc_now().alias("timestamp_publicacao"),
    )


def serialize_alarm() -> Column:
    """Serialize an alarm row to a JSON object, preserving null fields and microsecond timestamp precision."""
    return to_json(struct(*ALARM_BODY_SCHEMA.names), _WRITE_OPTIONS)


def decode_body() -> Column:
    """Return the message body as a string, or null if it isn't valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def with_parsed_json(
    df: DataFrame, output_col: str, json_text: Column, schema: DataType
) -> DataFrame:
    """Add a column with ``json_text`` parsed using ``schema``, or null if it isn't a single valid JSON object.

    Spark's parser ignores trailing content and returns the same all-null row for malformed input as for an empty
    object. To detect both cases, the input is parsed as the first element of a two-element array. The second is a
    sentinel holding the input's hash, so the input can't forge it, and is reached only if the input is exactly one value.
    The parser also continues past malformed string literals, so those are validated separately.
    """
    checksum = xxhash64(json_text).cast("string")
    element_schema = schema
    if isinstance(schema, StructType):
        element_schema = extend_schema(schema, **{_SENTINEL_FIELD: TEXT})
    wrapped_json = concat(
        lit("["), json_text, lit(f',{{"{_SENTINEL_FIELD}":"'), checksum, lit('"}]')
    )
    parsed = df.withColumn(
        output_col,
        from_json(
            wrapped_json, ArrayType(element_schema), {"allowSingleQuotes": "false"}
        ),
    )
    is_valid = (
        (size(output_col) == 2)
        & (get(output_col, 1)[_SENTINEL_FIELD] == checksum)
        & json_text.rlike(_VALID_STRINGS_PATTERN)
    )
    return parsed.withColumn(output_col, when(is_valid, get(output_col, 0)))


def _typed_field(name: str) -> Column:
    parsed = col("_body")[name]
    if name in _TIMESTAMP_FIELDS:
        return parse_iso(parsed)
    if ALARM_BODY_SCHEMA[name].dataType == TEXT:
        return _raw_text_field(name, parsed)
    return _parse_rain_field(parsed) if name == _RAIN_FIELD else parsed


def _raw_text_field(name: str, parsed: Column) -> Column:
    """Return a string field, preserving the original formatting of numeric values.

    Spark normalizes numbers (``1.50`` becomes ``1.5``), so the few affected bodies are reparsed with all bare values quoted.
    """
    raw_value = get_json_object(
        regexp_replace(decode_body(), _NEXT_UNQUOTED_VALUE_PATTERN, '$1"$2"'),
        f"$.{name}",
    )
    is_same_number = raw_value.try_cast("double") == btrim(parsed, lit('"')).try_cast(
        "double"
    )
    return coalesce(
        when(parsed.rlike(_NORMALIZED_NUMBER_PATTERN), when(is_same_number, raw_value)),
        parsed,
    )


def _parse_rain_field(parsed: Column) -> Column:
    """Accept a finite number or unquoted NaN. Spark also parses ``"NaN"`` as NaN, so NaNs are checked against the raw body."""
    is_unquoted_nan = isnan(parsed) & decode_body().rlike(rf'"{_RAIN_FIELD}"\s*:\s*NaN')
    return when(is_unquoted_nan, parsed).otherwise(finite_or_null(parsed))


def _number_duplicates(df: DataFrame, copies_per_task: int) -> DataFrame:
    """Add a 1-based ``copy`` index to identical rows by counting and re-exploding them, chunking large groups."""
    counts = df.groupBy(*df.columns).count()
    count = col("count")
    chunk_start = col("first")
    small_groups = counts.where(count <= copies_per_task).withColumn("first", lit(1))
    chunk_starts = sequence(lit(1), count, lit(copies_per_task))
    large_groups = counts.where(count > copies_per_task).withColumn(
        "first", explode(chunk_starts)
    )
    copy_index = explode(
        sequence(chunk_start, least(count, chunk_start + copies_per_task - 1))
    )
    return small_groups.union(
        repartition_for_fanout(large_groups, *df.columns, "first")
    ).select(*df.columns, copy_index.alias("copy"))
