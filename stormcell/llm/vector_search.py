"""Exact top-k search by inner product, with cover trees over both the queries and the vectors.

Spark handles the top level: the vectors are partitioned into balls, and each query first searches the nearest one.
Its k-th score there is used to prune balls that can't contain a better match, and the query is sent only to the rest.
Within a ball, each task takes one query block and one vector block, and runs a dual-tree search that prunes node pairs.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    asc,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from stormcell.llm.cover_tree import (
    Balls,
    DualTreeSearch,
    farthest_point_cover,
    euclidean_distances,
    squared_norms,
)
from stormcell.llm.ragged import RaggedArray
from stormcell.llm.rows import array_literal, materialize_with_row_id
from stormcell.llm.text import make_struct_array
from stormcell.scaling.ordering import top_per_group
from stormcell.session import get_shuffle_partitions
from stormcell.storage import materialize

_MAX_BALLS = 1024
_BALLS_PER_BLOCK = 4
_SAMPLES_PER_BALL = 16
_TASKS_PER_PARTITION = 4
_ROWS_PER_BATCH = 512
_RESULT_SCHEMA = "serial long, query_id long, vec_id long, score double"


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_components: int = 1 << 21
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need an integer ``vec_id`` and an ``embedding``. Vectors with the query's own id are excluded,
    and ties go to the smaller id. Scores are doubles, so they are exact for integers while they stay below 2^53.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are not deduplicated: a duplicate query is answered twice, and a duplicate vector takes
    two ranks. A task holds two blocks of about ``block_components`` values, regardless of duplicates.
    Ball centres are chosen from a sample of at most 16,384 vectors; the sampling doesn't affect the result.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    (_, query_dim), (count, dim) = (
        df.agg(F.count("*"), coalesce(F.max(size("embedding")), lit(0))).first()
        for df in (queries, vectors)
    )
    dim = max(dim, query_dim)
    block_rows = max(1, block_components // max(dim, k))
    centres = _select_centres(
        vectors, count, dim, min(_MAX_BALLS, 1 + _BALLS_PER_BLOCK * count // block_rows)
    )
    queries, vectors = (
        materialize_with_row_id(_with_nearest_ball(df, centres))
        for df in (queries, vectors)
    )

    ball_stats = np.zeros((3, len(centres)))
    for ball, *stats in (
        vectors.groupBy("ball")
        .agg(F.count("*"), F.max("distance"), F.max("square"))
        .collect()
    ):
        ball_stats[:, ball] = stats
    ball_sizes = ball_stats[0]
    balls = Balls(centres, *ball_stats[1:])

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, ["serial"], [desc("score"), asc("vec_id")], k)

    initial_queries = queries.withColumns(
        {"floor": lit(-math.inf), "visits": array("ball")}
    )
    initial_top_k = materialize(
        select_top_k(_search(initial_queries, vectors, ball_sizes, k, block_rows))
    )
    min_scores = initial_top_k.where(col("place") == k).select(
        "serial", col("score").alias("floor")
    )
    routed_queries = materialize(
        _with_candidate_balls(
            queries.join(min_scores, "serial", "left").fillna({"floor": -math.inf}),
            balls,
        )
    )
    ranked = select_top_k(
        initial_top_k.drop("place").unionByName(
            _search(routed_queries, vectors, ball_sizes, k, block_rows)
        )
    )
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed.where(col("vec_id").isNotNull() & is_finite("embedding"))


def _select_centres(
    vectors: DataFrame, count: int, dim: int, num_balls: int
) -> np.ndarray:
    sample_size = num_balls * _SAMPLES_PER_BALL
    sample = (
        vectors.sample(sample_size / max(count, sample_size), seed=0)
        .limit(sample_size)
        .toArrow()["embedding"]
    )
    points = (
        _to_matrix(sample.combine_chunks(), dim) if len(sample) else np.zeros((1, dim))
    )
    return points[farthest_point_cover(points, num_balls, shrink=0)[0]]


def _with_nearest_ball(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    centres_bc = rows.sparkSession.sparkContext.broadcast(centres)

    def find_nearest_ball(points: np.ndarray) -> pa.Array:
        sq_norms = squared_norms(points)
        distances = euclidean_distances(
            points @ centres_bc.value.T,
            sq_norms[:, None],
            squared_norms(centres_bc.value),
        )
        return make_struct_array(
            ball=distances.argmin(axis=1).astype(np.int32),
            distance=distances.min(axis=1),
            square=sq_norms,
        )

    nearest_ball_udf = _make_vector_udf(
        find_nearest_ball, "ball int, distance double, square double", centres.shape[1]
    )
    return rows.withColumn("located", nearest_ball_udf("embedding")).select(
        "vec_id", "embedding", "located.*"
    )


def _with_candidate_balls(queries: DataFrame, balls: Balls) -> DataFrame:
    """Add ``visits``: the balls, other than a query's own, whose score upper bound is at least its ``floor``."""
    balls_bc = queries.sparkSession.sparkContext.broadcast(tuple(balls))

    def find_candidate_balls(points: np.ndarray, min_scores: np.ndarray) -> pa.Array:
        bounds = Balls(
            points, np.zeros(len(points)), squared_norms(points)
        ).upper_bounds(Balls(*balls_bc.value))
        is_candidate = bounds >= min_scores[:, None]
        return RaggedArray.of_lengths(
            np.nonzero(is_candidate)[1].astype(np.int32), is_candidate.sum(axis=1)
        ).to_lists()

    candidate_balls = _make_vector_udf(
        find_candidate_balls, "array<int>", balls.centres.shape[1]
    )("embedding", "floor")
    return queries.withColumn("visits", array_remove(candidate_balls, col("ball")))


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    ball_sizes: np.ndarray,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top-k vectors scoring at least ``floor``, per block of the balls listed in ``visits``."""
    ball_queries = queries.withColumn("ball", explode("visits"))
    query_counts = np.zeros(len(ball_sizes))
    for ball, count in ball_queries.groupBy("ball").count().collect():
        query_counts[ball] = count
    heights, widths = (
        np.ceil(counts / block_rows).astype(int)
        for counts in (query_counts, ball_sizes)
    )
    cell_counts = heights * widths

    # Each ball has a grid of cells, with one row per query block and one column per vector block.
    layout = (heights, widths, cell_counts.cumsum() - cell_counts)
    height, width, offset = (
        array_literal(by_ball.tolist(), "int")[col("ball")] for by_ball in layout
    )
    row_start = offset + pmod(F.hash("serial"), height) * width
    col_start = offset + pmod(F.hash("serial"), width)
    grid_row = sequence(row_start, row_start + width - 1)
    grid_col = sequence(col_start, offset + height * width - 1, width)
    columns = ["serial", "vec_id", "embedding"]
    has_grid = height * width > 0
    replicated = (
        ball_queries.where(has_grid)
        .select(*columns, "floor", explode(grid_row).alias("cell"))
        .unionByName(
            vectors.where(has_grid).select(*columns, explode(grid_col).alias("cell")),
            allowMissingColumns=True,
        )
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k)

    # The cell count can grow with queries x vectors, so cap the tasks and let each process its cells sequentially.
    num_tasks = int(
        np.clip(
            cell_counts.sum(),
            1,
            _TASKS_PER_PARTITION * get_shuffle_partitions(queries.sparkSession),
        )
    )
    return (
        replicated.repartitionById(num_tasks, "cell")
        .groupBy("cell")
        .applyInArrow(search, _RESULT_SCHEMA)
    )


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    row_ids, ids, min_scores = (
        cell[name].to_numpy() for name in ("serial", "vec_id", "floor")
    )
    is_query = ~np.isnan(min_scores)
    if is_query.all() or not is_query.any():
        return pa.table(
            {
                "serial": ids[:0],
                "query_id": ids[:0],
                "vec_id": ids[:0],
                "score": min_scores[:0],
            }
        )
    points = _to_matrix(cell["embedding"].combine_chunks())
    search = DualTreeSearch(
        ids[is_query],
        points[is_query],
        ids[~is_query],
        points[~is_query],
        k,
        min_scores[is_query],
    )
    query_idx, match_idx = np.nonzero(search.found)
    return pa.table(
        {
            "serial": row_ids[is_query][query_idx],
            "query_id": ids[is_query][query_idx],
            "vec_id": search.ids[query_idx, match_idx],
            "score": search.scores[query_idx, match_idx],
        }
    )


def _make_vector_udf(
    kernel: Callable[..., pa.Array], return_type: str, dim: int
) -> Callable:
    """Build an Arrow UDF that calls ``kernel`` in batches, passing the vectors as a matrix, then any other columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), _ROWS_PER_BATCH)
        batches = (
            [column[start : start + _ROWS_PER_BATCH] for column in columns]
            for start in starts
        )
        return pa.concat_arrays(
            [
                kernel(_to_matrix(vectors, dim), *map(np.asarray, rest))
                for vectors, *rest in batches
            ]
        )

    return arrow_udf(apply, return_type)


def _to_matrix(vectors: pa.Array, min_dim: int = 0) -> np.ndarray:
    rows = RaggedArray.of_lists(vectors)
    points = np.zeros((len(vectors), rows.lengths.max(initial=min_dim)))
    points[np.arange(points.shape[1]) < rows.lengths[:, None]] = rows.values
    return points
