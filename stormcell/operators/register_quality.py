"""Data profiling and quality checks for the station register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from stormcell.functions.columns import weighted_mode, total
from stormcell.operators.stations import STATION_DETAIL_COLUMNS
from stormcell.scaling.ordering import top_per_group
from stormcell.storage import materialize

# Placeholder that the register uses for non-public coordinates.
MASK = "*"


def profile_register(
    records: DataFrame, top_operators: int = 15, top_states: int = 30
) -> DataFrame:
    """Compute the register's totals and its most frequent operators and states in a single pass.

    Each metric is a row of ``section``, ``place`` (rank), ``label`` and ``amount``.
    """
    profiled_columns = (
        "masked",
        "numero_estacao",
        "codigo_municipio",
        "prestadora",
        "uf",
    )
    counts = materialize(
        _value_counts(
            records.withColumn("masked", _is_masked().cast("string")), profiled_columns
        )
    )
    column = col("column_name")
    value = col("value")

    def count_records_where(condition: Column) -> Column:
        return total(when((column == "masked") & condition, col("rows")))

    totals = {
        "linhas": count_records_where(lit(True)),
        "mascaradas": count_records_where(value == "true"),
        "com_valor": count_records_where(value == "false"),
        "estacoes_distintas": count(when(column == "numero_estacao", value)),
        "municipios_distintos": count(when(column == "codigo_municipio", value)),
    }
    metrics = [
        struct(
            lit(position).alias("place"),
            lit(label).alias("label"),
            amount.alias("amount"),
        )
        for position, (label, amount) in enumerate(totals.items(), start=1)
    ]
    summary = counts.agg(array(*metrics).alias("figures"))
    summary = summary.select(lit("total").alias("section"), inline("figures"))

    sort_order = [desc("rows"), value.asc_nulls_last()]
    max_rank = max(top_operators, top_states)
    ranked = top_per_group(
        counts.where(column.isin("prestadora", "uf")),
        ["column_name"],
        sort_order,
        max_rank,
    )
    top_values = ranked.where(
        col("place") <= when(column == "uf", top_states).otherwise(top_operators)
    )
    return summary.union(top_values.select("column_name", "place", "value", "rows"))


def compute_masked_share(register: DataFrame) -> DataFrame:
    """Count masked, unmasked and null latitudes per operator and state, with the masked share of non-nulls."""
    counts = register.groupBy("prestadora", "uf").agg(
        count("*").alias("linhas"),
        count_if(_is_masked()).alias("mascaradas"),
        count_if(~_is_masked()).alias("com_valor"),
        count_if(isnull("latitude")).alias("sem_valor"),
    )
    return counts.withColumn(
        "masked_share", try_divide("mascaradas", col("mascaradas") + col("com_valor"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, distinct count, maximum length and mode of each column in an all-string DataFrame."""
    # A null placeholder with a count of 0 keeps each column in the result when the input is empty.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(df.columns)), lit(None).cast("string"), lit(0)
    )
    value, row_count = col("value"), col("rows")
    return (
        _value_counts(df, df.columns)
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            total(when(value.isNull(), row_count)).alias("null_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            weighted_mode("value", "rows").alias("top_value"),
            F.max(when(value.isNull(), 0).otherwise(row_count)).alias("top_rows"),
        )
    )


def find_station_conflicts(
    register: DataFrame, columns: Sequence[str] = STATION_DETAIL_COLUMNS
) -> DataFrame:
    """Find the (station, column) pairs with more than one distinct non-null value."""
    counts = _value_counts(
        register.where(col("numero_estacao").isNotNull()), columns, ["numero_estacao"]
    )
    return (
        counts.where(col("value").isNotNull())
        .groupBy("numero_estacao", "column_name")
        .agg(
            count("*").alias("variants"),
            weighted_mode("value", "rows").alias("top_value"),
            (F.sum("rows") - F.max("rows")).alias("other_rows"),
        )
        .where(col("variants") > 1)
    )


def _is_masked() -> Column:
    return col("latitude") == MASK


def _value_counts(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    unpivoted = df.unpivot(list(group_keys), list(columns), "column_name", "value")
    return unpivoted.groupBy(*group_keys, "column_name", "value").agg(
        count("*").alias("rows")
    )
