"""Schema drift detection: the fields and JSON types that producers send, regardless of the consumer's schema.

Each body is first normalized to a template that preserves its field names and value types. Nearly all messages
share a few templates, so they are pre-aggregated before the shuffle and only the distinct templates are parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    inline,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import MapType

from stormcell.operators.messages import (
    JSON_STRING_CONTENT,
    decode_body,
    with_parsed_json,
)
from stormcell.schemas import ALARM_BODY_SCHEMA, TEXT

# A template keeps the captured groups: string values are emptied and numbers are cut to their leading digits.
_STRING_VALUE_PATTERN = rf'("){JSON_STRING_CONTENT}(")'
_NUMBER_VALUE_PATTERN = r"(?:(-?[1-9])\d*+|(-?0))(?:(\.\d)\d*+)?"
_STRING_OR_MEMBER_PATTERN = rf'("{JSON_STRING_CONTENT}")(?:(\s*+:\s*+)(?:{_STRING_VALUE_PATTERN}|{_NUMBER_VALUE_PATTERN}))?'
_CAPTURED_GROUPS = "$1$2$3$4$5$6$7"


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Count messages per top-level ``field_name`` and ``json_type``, with first-seen and last-seen timestamps.

    ``declared`` indicates whether the field is in the alarm schema. For duplicate keys, the last value is used.
    """
    template = regexp_replace(
        decode_body(), _STRING_OR_MEMBER_PATTERN, _CAPTURED_GROUPS
    )
    template_counts = messages.groupBy(template.alias("outline")).agg(
        count("*").alias("messages"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    return (
        with_parsed_json(template_counts, "fields", col("outline"), MapType(TEXT, TEXT))
        .select(
            "messages",
            "first_seen",
            "last_seen",
            inline(_deduplicate_fields(col("fields"))),
        )
        .groupBy(
            col("key").alias("field_name"), _json_type(col("value")).alias("json_type")
        )
        .agg(
            col("key").isin(ALARM_BODY_SCHEMA.names).alias("declared"),
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _deduplicate_fields(fields: Column) -> Column:
    """Return the last map entry for each key, since Spark's JSON parser keeps duplicate keys."""
    names = map_keys(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, size(names)), entry["key"])

    return F.filter(map_entries(fields), is_last_occurrence)


def _json_type(value: Column) -> Column:
    """Infer the JSON type of a template value, which the parser returns as a string."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )
