"""Tests for the scaling utilities against brute-force results. Low thresholds force the large-data code paths."""

import math
import operator
import random
from collections import defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id, when

from stormcell.scaling.components import with_components
from stormcell.scaling.joins import lookup_join, exclude_stored_keys
from stormcell.scaling.nearest import with_nearest_target
from stormcell.scaling.ordering import (
    with_global_row_number,
    top_per_group,
    with_preceding_aggregate,
)
from stormcell.scaling.proximity import with_proximity_groups
from stormcell.scaling.quantiles import percentile_rank, compute_values_at_ranks
from stormcell.session import session_settings
from stormcell.storage import materialize
from tests.building import make_df, collect_rows
from tests.comparing import get_physical_plan

POSITION_SCHEMA = "position struct<latitude: double, longitude: double>"


@pytest.fixture
def separate_tasks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def haversine_km(origin, target) -> float:
    # Subtract before converting to radians to preserve exact distance ties.
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(origin, target)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(origin[0]))
        * math.cos(math.radians(target[0]))
        * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_random_positions(rng, centre, degrees, count) -> list[tuple[float, float]]:
    return [
        (
            max(-90.0, min(90.0, centre[0] + rng.uniform(-degrees, degrees))),
            (centre[1] + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


@pytest.mark.usefixtures("no_broadcasts", "separate_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_spreads_skewed_key_across_partitions_without_losing_rows(
    spark, how, hot_key
):
    facts = [(number, hot_key if number % 2 else number) for number in range(2000)]
    names = {key: f"key {key}" for key in [None, *range(0, 2000, 4)]}
    joined_df = lookup_join(
        make_df(spark, "id long, key long", facts),
        make_df(spark, "key long, name string", names.items()),
        ["key"],
        how,
    )

    expected = [
        (*fact, names.get(fact[1]))
        for fact in facts
        if how == "left" or fact[1] in names
    ]
    assert collect_rows(joined_df) == [
        row[: len(joined_df.columns)] for row in expected
    ]
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 0.4 * len(expected)


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(spark):
    stored_df = materialize(spark.range(0, 100_000, 2))
    batch_df = spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        new_df = exclude_stored_keys(batch_df, stored_df, ["id"])
        matched_df = lookup_join(batch_df, stored_df, ["id"])
        assert collect_rows(new_df) == [(1,), (3,), (5,), (7,), (9,)]
        assert collect_rows(matched_df) == [(0,), (2,), (4,), (6,), (8,)]
        assert all(
            "BroadcastHashJoin LeftSemi" in get_physical_plan(result)
            for result in (new_df, matched_df)
        )


def test_top_rows_per_group(spark):
    key = when(col("id") % 3 == 0, "few").when(col("id") < 3, "tiny")
    df = spark.range(0, 3000, numPartitions=7).withColumn("key", key)
    assert collect_rows(
        top_per_group(df, ["key"], [desc("id")], 3), "key", "place", "id"
    ) == [
        *(
            (None, rank, value)
            for rank, value in enumerate([2999, 2998, 2996], start=1)
        ),
        *(
            ("few", rank, value)
            for rank, value in enumerate([2997, 2994, 2991], start=1)
        ),
        *(("tiny", rank, value) for rank, value in enumerate([2, 1], start=1)),
    ]


@pytest.mark.usefixtures("separate_tasks")
def test_global_row_numbers_are_consecutive_across_partitions(spark):
    names = [
        f"{prefix}{number}"
        for prefix in ("", "São ", "Z", "𝄞", "～")
        for number in range(200)
    ]
    numbered_df = with_global_row_number(
        make_df(spark, "name string", [(name,) for name in names]), ["name"]
    )
    assert collect_rows(numbered_df, "place", "name") == list(
        enumerate(sorted(names), start=1)
    )


@pytest.mark.parametrize(
    ("combine", "in_python"), [(F.max, max), (F.sum, operator.add)]
)
def test_running_aggregates_carry_across_blocks(spark, combine, in_python):
    rng = random.Random(1)
    rows, expected = [], []
    for key in ("hot", "other", None):
        positions = sorted(rng.sample(range(-50, 400), 150))
        values = [position // 10 + rng.randrange(20) for position in positions]
        rows += [(key, *pair) for pair in zip(positions, values)]
        expected += [
            (key, *pair)
            for pair in zip(positions, [None, *accumulate(values, in_python)])
        ]
    result = with_preceding_aggregate(
        make_df(spark, "key string, at long, value long", rows),
        ["key"],
        "at",
        "value",
        combine,
        16,
    )
    assert set(collect_rows(result, "key", "at", "earlier")) == set(expected)


@pytest.mark.parametrize("task_values", [2, 1_000_000])
def test_order_statistics_are_exact_regardless_of_value_distribution(
    spark, task_values
):
    rng = random.Random(2)
    samples = [("wide", rng.randrange(-(10**12), 10**12), 1) for _ in range(300)]
    samples += [
        ("crowded", 10**17 + rng.randrange(10 ** rng.randrange(1, 12)), 1)
        for _ in range(300)
    ]
    samples += [
        (None, rng.randrange(-2, 3), rng.randrange(1, 50)) for _ in range(20)
    ] + [("single", 7, 1)]
    groups = defaultdict(list)
    for key, value, weight in samples:
        groups[key] += [value] * weight

    percentiles = (1, 50, 95, 100)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    result = compute_values_at_ranks(
        make_df(spark, "key string, value long, weight long", samples),
        ["key"],
        ranks,
        task_values,
    )
    assert {key: values for key, *values in result.collect()} == {
        key: [
            sorted(values)[-(-len(values) * percentile // 100) - 1]
            for percentile in percentiles
        ]
        for key, values in groups.items()
    }


@pytest.mark.parametrize("task_edges", [250, 500_000])
def test_connected_components_of_paths_stars_and_isolated_nodes(spark, task_edges):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(300)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(999, leaf) for leaf in range(700, 999)] + [(5, 5), (1, 0)]
    edges += [tuple(rng.sample(range(400, 600), 2)) for _ in range(90)]
    nodes = spark.range(1300).toDF("node")
    result = with_components(
        nodes, make_df(spark, "node long, neighbour long", edges), task_edges
    )
    assert collect_rows(result) == sorted(
        find_connected_components(range(1300), edges).items()
    )


@pytest.mark.parametrize(
    "broadcast_bytes", ["10MB", "1000"], ids=["in memory", "by grid"]
)
def test_finds_nearest_target_at_any_distance_and_across_antimeridian(
    spark, broadcast_bytes
):
    rng = random.Random(4)
    target_coords = generate_random_positions(
        rng, (-21, -43), 0.05, 150
    ) + generate_random_positions(rng, (-15, -50), 15, 200)
    target_coords += generate_random_positions(
        rng, (10, 179.5), 0.4, 20
    ) + generate_random_positions(rng, (89, 100), 0.9, 5)
    target_coords += [(40.0, 10.5), (40.0, 9.5)]
    targets = [
        (f"T{number:03d}", coords)
        for number, coords in enumerate(target_coords + target_coords[:50])
    ]
    positions = (
        generate_random_positions(rng, (-21, -43), 0.1, 80)
        + generate_random_positions(rng, (0, 0), 180, 80)
        + target_coords[:5]
    )
    positions += (
        generate_random_positions(rng, (10, -179.9), 0.1, 10)
        + generate_random_positions(rng, (89.5, -80), 0.5, 10)
        + [(40.0, 10.0)]
    )

    positions_df = make_df(
        spark, POSITION_SCHEMA, [(position,) for position in set(positions)]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        result = with_nearest_target(
            positions_df, make_df(spark, f"target string, {POSITION_SCHEMA}", targets)
        )
    expected = {
        position: min(
            (haversine_km(position, coords), name) for name, coords in targets
        )
        for position in positions
    }
    assert collect_rows(result) == sorted(
        (position, name, pytest.approx(km)) for position, (km, name) in expected.items()
    )


def test_proximity_groups_are_transitive_and_respect_distance_threshold(spark):
    rng = random.Random(5)
    deg_per_metre = 1 / 111_194.93
    positions = generate_random_positions(
        rng, (-21, -43), 400 * deg_per_metre, 250
    ) + generate_random_positions(rng, (0, 180), 80 * deg_per_metre, 15)
    positions += [(10 + step * 49.99 * deg_per_metre, 10.0) for step in range(20)]
    positions += [(20 + step * 50.01 * deg_per_metre, 10.0) for step in range(5)]
    positions += [(90 - 20 * deg_per_metre, longitude) for longitude in (0.0, 180.0)]
    # Two dense clusters whose closest points are just within the distance threshold, plus duplicates of one position.
    positions += generate_random_positions(
        rng, (5, 5), 5 * deg_per_metre, 100
    ) + generate_random_positions(
        rng, (5 + 59.5 * deg_per_metre, 5), 5 * deg_per_metre, 100
    )
    positions += [(30.0, 30.0)] * 30

    grouped_df = with_proximity_groups(
        make_df(spark, f"id long, {POSITION_SCHEMA}", enumerate(positions)), 0.05
    )
    groups = [
        row[1] for row in grouped_df.groupBy("group").agg(collect_list("id")).collect()
    ]
    ids = range(len(positions))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if haversine_km(positions[a], positions[b]) <= 0.05
    ]
    actual = sorted((point_id, min(group)) for group in groups for point_id in group)
    assert actual == sorted(find_connected_components(ids, edges).items())
