"""Tests for cover trees and top-k search, validated against brute-force pairwise scoring."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, size

from stormcell.llm import vector_search
from stormcell.llm.cover_tree import CoverTree, DualTreeSearch
from stormcell.llm.vector_search import top_inner_products
from tests.building import make_df, collect_rows
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
VECTOR_GENERATORS = {
    "clusters": lambda rng: rng.choice(rng.integers(-90, 90, (30, 16)), 4000)
    + rng.integers(-3, 4, (4000, 16)),
    "uniform": lambda rng: rng.integers(-9, 9, (3000, 64)),
    "mostly ties": lambda rng: rng.integers(0, 2, (3000, 3)),
    "all equal": lambda rng: np.ones((3000, 4)),
    "uneven lengths": lambda rng: rng.integers(-9, 9, (3000, 2))
    * 10 ** rng.integers(0, 6, (3000, 1)),
    "equidistant": lambda rng: np.eye(400),
}


def find_neighbours_brute_force(queries, vectors, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbours)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = VECTOR_GENERATORS["clusters"](np.random.default_rng(0)).astype(float)
    tree = CoverTree(points, leaf_size=20)
    centres, radii, _ = tree.balls
    assert sorted(tree.members(np.flatnonzero(tree.is_leaf))) == list(
        range(len(points))
    )
    for node in np.arange(len(radii))[:, None]:
        assert (
            np.linalg.norm(points[tree.members(node)] - centres[node], axis=1).max()
            <= radii[node] + 1e-9
        )
        if len(children := tree.children(node)):
            assert (centres[children[0]] == centres[node]).all()
            distances = [
                np.linalg.norm(a - b) for a, b in combinations(centres[children], 2)
            ]
            assert min(distances) >= radii[children].max() - 1e-9


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_pruned_search_matches_brute_force(shape):
    rng = np.random.default_rng(1)
    points = VECTOR_GENERATORS[shape](rng).astype(float)
    ids = rng.permutation(len(points))
    search = DualTreeSearch(ids[::2], points[::2], ids, points, k=7)
    scores = np.where(
        ids[::2, None] == np.sort(ids), -np.inf, points[::2] @ points[np.argsort(ids)].T
    )
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    assert (search.ids == expected).all() and (
        search.scores == np.take_along_axis(scores, expected, 1)
    ).all()


def test_prunes_most_comparisons_for_well_separated_clusters():
    rng = np.random.default_rng(2)
    points = np.rint(
        rng.normal(0, 60, (20, 32))[np.arange(30_000) % 20]
        + rng.normal(0, 4, (30_000, 32))
    )
    ids = np.arange(len(points))
    assert DualTreeSearch(
        ids[::7], points[::7], ids, points, k=10
    ).compared < 0.15 * len(ids) * len(ids[::7])


def test_blockwise_search_matches_brute_force(spark):
    points = np.random.default_rng(3).integers(-3, 4, (300, 5)).astype(float).tolist()
    vectors = [(i - 50, points[i if i % 3 else 0]) for i in range(300)]
    neighbours_df = top_inner_products(
        make_df(spark, VECTOR_SCHEMA, vectors[::2]),
        make_df(spark, VECTOR_SCHEMA, vectors),
        5,
        500,
    )
    assert collect_rows(neighbours_df) == find_neighbours_brute_force(
        vectors[::2], vectors, 5
    )


def test_routes_queries_only_to_balls_in_their_own_cluster(spark, monkeypatch):
    def spy_on_search(queries, vectors, sizes, *args):
        visit_ratios.append(queries.agg(avg(size("visits"))).first()[0] / len(sizes))
        return original_search(queries, vectors, sizes, *args)

    visit_ratios = []
    original_search = vector_search._search
    monkeypatch.setattr(vector_search, "_search", spy_on_search)
    points = 100 * np.eye(8)[np.arange(400) % 8] + np.random.default_rng(4).integers(
        -3, 4, (400, 8)
    )
    vectors = list(enumerate(points.tolist()))
    neighbours_df = top_inner_products(
        make_df(spark, VECTOR_SCHEMA, vectors[::5]),
        make_df(spark, VECTOR_SCHEMA, vectors),
        3,
        1600,
    )
    assert collect_rows(neighbours_df) == find_neighbours_brute_force(
        vectors[::5], vectors, 3
    )
    assert sum(visit_ratios) < 0.25


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, -1.0, 5.0]),
        (2, [3.0]),
        (4, [2.0, 2.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows)
    )
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert collect_rows(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == find_neighbours_brute_force(valid_rows, valid_rows, 20)
    assert (
        top_inner_products(vectors_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, vectors_df, 3).isEmpty()
    )
