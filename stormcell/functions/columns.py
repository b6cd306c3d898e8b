"""Column expressions and aggregates shared by several operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    isnull,
    lit,
    min_by,
    nanvl,
    pmod,
    struct,
    theta_sketch_agg,
    theta_union_agg,
    when,
    xxhash64,
)

# 2^12 hashes per sketch: exact up to about 4,096 values, with a standard error of 1.6% beyond.
_SKETCH_SIZE_LOG2 = 12


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def nan_as_null(col: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(col, lit(None).cast("double"))


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < float("inf"), col)


def floor_to(col: Column, step: int) -> Column:
    """Round an integer column down to a multiple of ``step`` without converting to double."""
    return col - pmod(col, lit(step))


def pushdown_barrier(*col_names: str) -> Column:
    """Select expensive columns while preventing predicate pushdown from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions. It leaves
    a filter above a generator, so the columns are wrapped in a single-row generator.
    """
    return inline(array(struct(*col_names)))


def total(col: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def min_struct(*col_names: str) -> Column:
    """Aggregate: return a struct of the given columns from the row that sorts first by them, nulls last."""
    sort_keys = [
        key for col_name in col_names for key in (isnull(col_name), F.col(col_name))
    ]
    return min_by(struct(*col_names), struct(*sort_keys))


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate: return the non-null value with the highest precomputed count, breaking ties by smallest value."""
    return min_by(
        value_col,
        when(F.col(value_col).isNotNull(), struct(-F.col(count_col), value_col)),
    )


def distinct_sketch(col_name: str) -> Column:
    """Aggregate: build a mergeable Theta sketch of a column's non-null values, independent of row order.

    The values are hashed first, because the sketch would otherwise skip empty strings.
    """
    return theta_sketch_agg(
        when(F.col(col_name).isNotNull(), xxhash64(col_name)), _SKETCH_SIZE_LOG2
    )


def union_sketches(col_name: str) -> Column:
    """Aggregate: return the union of a column of Theta sketches."""
    return theta_union_agg(col_name, _SKETCH_SIZE_LOG2)
