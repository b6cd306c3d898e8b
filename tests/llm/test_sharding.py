"""Tests for k-d tree sharding."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stormcell.llm.sharding import assign_shards, write_shards
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert (
            row.slot == len(shards[row.shard])
            and row.size == len((row.text or "").encode()) + 8
        )
        shards[row.shard].append(row)
    return shards


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(0)
    docs = create_documents_df(
        spark, [f"{doc_id} " + "x" * rng.randrange(200) for doc_id in range(601)]
    )
    docs = docs.withColumns(
        {"x": col("doc_id") * 37 % 601, "y": F.pow(col("doc_id") * 101 % 601 + 600, 2)}
    )
    shards = group_by_shard(assign_shards(docs, ["x", "y"], shards=6))
    all_rows = [row for rows in shards.values() for row in rows]

    def compute_range(rows, axis):
        return max(row[axis] for row in rows) - min(row[axis] for row in rows)

    def split(rows, num_leaves):
        if num_leaves == 1:
            return [{row.doc_id for row in rows}]
        axis = max(
            "xy",
            key=lambda name: compute_range(rows, name) / compute_range(all_rows, name),
        )
        rows = sorted(rows, key=lambda row: row[axis])
        target_bytes = sum(row.size for row in rows) * (num_leaves // 2) / num_leaves
        split_index = min(
            range(len(rows)),
            key=lambda count: abs(sum(row.size for row in rows[:count]) - target_bytes),
        )
        return split(rows[:split_index], num_leaves // 2) + split(
            rows[split_index:], num_leaves - num_leaves // 2
        )

    assert [{row.doc_id for row in shards[shard_id]} for shard_id in range(6)] == split(
        all_rows, 6
    )


def test_splits_hot_key_across_shards_and_colocates_small_duplicate_groups(spark):
    hot_text = "one text for a third of all rows"
    texts = [
        hot_text if n % 3 == 0 else f"text {n // 6} " * (1 + n // 6 % 7)
        for n in range(6_000)
    ]
    rows = [
        (doc_id, text, "xx", f"source {doc_id % 5}")
        for doc_id, text in enumerate(texts)
    ]
    total_bytes = sum(len(text) + 8 for text in texts)
    sharded_df, repartitioned_df = (
        assign_shards(
            create_documents_df(spark, rows, partitions),
            ["source", "n_chars"],
            target_bytes=total_bytes // 7 + 1,
        )
        for partitions in (1, 5)
    )
    assert collect_rows(sharded_df, "doc_id", "shard", "slot") == collect_rows(
        repartitioned_df, "doc_id", "shard", "slot"
    )
    shards = group_by_shard(sharded_df)
    assert [
        sum(row.size for row in shards[shard_id]) for shard_id in range(7)
    ] == pytest.approx([total_bytes / 7] * 7, rel=0.02)
    text_shard_pairs = {
        (row.text, shard_id)
        for shard_id, shard_rows in shards.items()
        for row in shard_rows
        if row.text != hot_text
    }
    assert len(text_shard_pairs) == len(set(texts)) - 1


def test_handles_edge_case_rows_and_writes_one_ordered_file_per_shard(spark, tmp_path):
    rows = [
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
        *[(1, "again " * 1_000)] * 400,
        (2, "long " * 100_000),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    sharded_df = assign_shards(docs, ["lang", "n_chars", lit(float("nan"))], shards=3)
    shards = group_by_shard(sharded_df)
    assert_clashing_columns_preserved(shards[0])
    assert sum(map(len, shards.values())) == len(rows) and all(
        len(shards[shard_id]) > 50 for shard_id in range(3)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_id, shard_rows in shards.items():
        (file,) = (tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet")
        assert pq.ParquetFile(file).read(["text"])["text"].to_pylist() == [
            row.text for row in shard_rows
        ]


def test_fewer_rows_than_shards(spark):
    shards = group_by_shard(
        assign_shards(create_documents_df(spark, ["a", "b"]), ["n_chars"], shards=5)
    )
    assert sorted(map(len, shards.values())) == [1, 1]
    assert (
        assign_shards(create_documents_df(spark, []), ["n_chars"], shards=3).collect()
        == []
    )
