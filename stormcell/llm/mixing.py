"""Mixing sources to target weights by systematic sampling (Madow 1949), in built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    rint,
    substring,
    try_divide,
    when,
)

from stormcell.llm.ranges import with_prefix_sum
from stormcell.llm.rows import nest_columns, unnest_columns, materialize_with_row_id
from stormcell.llm.text import word_count
from stormcell.scaling.joins import lookup_join, null_safe_join
from stormcell.storage import materialize

# Expected copies are summed as integers with six hexadecimal places, so that the sums are exact.
_HEX_DIGITS = 6
_FIXED_POINT_SCALE = 16**_HEX_DIGITS


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``: in code point order, with null last, they take the cycle's values in turn."""
    sources = materialize(
        docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    )
    ranked = with_prefix_sum(sources, "place", lit(1), ["unnamed", "source"])
    return ranked.select(
        "source",
        lit(list(cycle))[(col("place") % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Decide how often the mix takes each document, given one row (``source``, ``weight``) for each source.

    The sources divide a ``share`` of all words by weight. No target exceeds ``max_repeats`` times its source;
    the excess goes to the others, again by weight. Within a source, the documents' expected copies are summed up
    from one random offset, and a document is taken once for each integer that its step crosses. They are lined
    up by size, so a source misses its target by no more than its longest document, and rounding.

    Each row is returned with its ``keep`` columns, ``size`` (words; 0 for null), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words). Null is a source like any other, and one without words or without a positive
    weight has the target 0. Equal sizes go by ``doc_id``, repeated rows count each, and reruns agree.
    """
    rows = materialize_with_row_id(
        nest_columns(docs, keep, source="source", id="doc_id", size=word_count("text"))
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_word_budget(
        null_safe_join(sources, weights, ["source"], "left"), share, max_repeats
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    steps = targets.withColumns(
        {
            "expected": rint(rate * _FIXED_POINT_SCALE).cast("long"),
            "offset": _random_offset(seed),
        }
    )

    lined_up = with_prefix_sum(
        lookup_join(rows, steps, ["source"]),
        "before",
        col("expected"),
        ["size", "id", "serial"],
        ["source"],
    )
    copies = floor(
        ((col("offset") + col("before")) % _FIXED_POINT_SCALE + col("expected"))
        / _FIXED_POINT_SCALE
    )
    planned = lined_up.withColumns(
        {"taken": copies * col("size"), "copies": copies.cast("int")}
    )
    return unnest_columns(planned, "size", "source_size", "target", "taken", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``docs``, unchanged, as often as ``plan_mix`` takes it."""
    wrapped = nest_columns(docs, doc_id="doc_id", source="source", text="text")
    planned = plan_mix(wrapped, weights, share, max_repeats, seed, keep=["row"])
    return unnest_columns(
        planned.select("row", explode(array_repeat(lit(True), "copies")))
    )


def _allocate_word_budget(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Raise the words per unit of weight until they fill the budget. Each pass caps at least one more source."""
    weight = col("weight")
    cap = col("source_size") * max_repeats
    sources = materialize(
        sources.select(
            "source", "source_size", greatest(weight, lit(0.0)).alias("weight")
        )
    )
    per_weight = 0.0
    while True:
        capped = weight * per_weight > cap
        words, capped_words, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(capped, cap).otherwise(0)),
            F.sum(when(~capped, weight)),
        ).first()
        if (
            not open_weight
            or (raised := (share * words - capped_words) / open_weight) <= per_weight
        ):
            return sources.select(
                "source", "source_size", least(weight * per_weight, cap).alias("target")
            )
        per_weight = raised


def _random_offset(seed: int) -> Column:
    digest = md5(concat_ws("|", lit(str(seed)), "source"))
    return conv(substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
