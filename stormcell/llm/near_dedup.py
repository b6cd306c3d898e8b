"""Near-duplicate clustering with SetSketch LSH banding. Every edge is verified on the full shingle sets.

Buckets are neither capped nor expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket selects a hub, and buckets with the same hub merge into a star. Texts that share a bucket therefore
   share a star, and a group of near-duplicates that collides in every band is processed only once.
3. Each member of a star is compared only with the hub, which connects most clusters at linear cost.
4. If the other members still span several clusters, those that share too few shingles with other clusters
   are pruned.
5. The rest are compared in bounded-size tiles, which return only the edges that merge clusters. Members of a
   star's largest cluster aren't compared with each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from stormcell.llm.rows import nest_columns, unnest_columns, materialize_with_row_id
from stormcell.llm.similarity import ShingleSimilarity
from stormcell.llm.text import WORD_PATTERN, text_digest, text_or_empty
from stormcell.scaling.components import with_components
from stormcell.scaling.joins import lookup_join, repartition_for_fanout
from stormcell.storage import materialize, materialize_result

# Each member counts as at least this many shingles, which bounds the number of members per tile.
_MIN_MEMBER_WEIGHT = 512


def near_duplicate_classes(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_shingles: int = 1 << 18,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Cluster near-duplicates and return the ``keep`` columns with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``kept`` marks rows with that id.
    Texts that are null or have no words match nothing. ``component_id`` is null only if all ids in the cluster
    are null. Rows that share an id are clustered by their own texts, and duplicate rows all get the same result.
    ``tile_shingles`` bounds how much a task compares at once and doesn't affect the result.
    """
    clusters = _get_duplicate_clusters(docs, similarity, tile_shingles).select(
        "digest", "n_shingles", "leader.id"
    )
    rows = lookup_join(
        nest_columns(docs, keep, own_id="doc_id", digest=text_digest("text")),
        clusters,
        ["digest"],
        "left",
    )
    component_id = when(col("n_shingles").isNotNull(), col("id")).otherwise(
        col("own_id")
    )
    output_columns = {
        "n_shingles": coalesce("n_shingles", lit(0)),
        "component_id": component_id,
        "kept": col("own_id").eqNullSafe(component_id),
    }
    return unnest_columns(rows.withColumns(output_columns), *output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster: the one with the lowest ``doc_id``, nulls last.

    Rows without words are deduplicated only by exact id and text.
    """
    key_columns = ["digest", "id_hash"]
    clusters = _get_duplicate_clusters(docs, similarity, tile_shingles).where(
        col("digest") == col("leader.digest")
    )
    representatives = clusters.select(
        "digest", xxhash64("leader.id").alias("id_hash"), lit(True).alias("leads")
    )
    rows = nest_columns(docs, digest=text_digest("text"), id_hash=xxhash64("doc_id"))
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(tiebreaker)
    )
    deduplicated = rows.withColumn("repeat", row_number).where(col("repeat") == 1)
    return unnest_columns(
        deduplicated.join(representatives, key_columns, "left").where(
            col("leads") | ~text_or_empty("row.text").rlike(WORD_PATTERN)
        )
    )


def _get_duplicate_clusters(
    docs: DataFrame, similarity: ShingleSimilarity, tile_shingles: int
) -> DataFrame:
    """Return ``digest``, ``n_shingles`` and the cluster's ``leader`` (id, digest) for each distinct text with words."""
    return materialize_result(
        docs.sparkSession,
        lambda: _compute_duplicate_clusters(docs, similarity, tile_shingles),
    )


def _compute_duplicate_clusters(
    docs: DataFrame, similarity: ShingleSimilarity, tile_shingles: int
) -> DataFrame:
    texts = docs.select(
        col("doc_id").alias("id"), text_digest("text").alias("digest"), "text"
    )
    sketches = texts.where(col("text").rlike(WORD_PATTERN)).select(
        "digest", "id", similarity.sketch("text").alias("sketch")
    )
    deduplicated = sketches.groupBy("digest").agg(
        F.min("id").alias("id"), first("sketch").alias("sketch")
    )
    nodes = materialize_with_row_id(deduplicated).withColumnRenamed("serial", "node")

    stars = _assign_bucket_hubs(nodes, similarity)
    shingle_sets = _load_shingle_sets(
        texts, lookup_join(nodes, stars.select("node").distinct(), ["node"]), similarity
    )
    candidate_pairs = stars.where(col("node") != col("hub"))
    hub_edges = materialize(_find_hub_edges(candidate_pairs, shingle_sets, similarity))
    components = with_components(
        shingle_sets.select("node", "sketch.n_shingles"), hub_edges
    )
    members = materialize(
        candidate_pairs.join(components.withColumnRenamed("component", "label"), "node")
    )
    unresolved = _find_unresolved_members(members, shingle_sets, similarity)
    edges = hub_edges.unionByName(
        _find_cross_cluster_edges(unresolved, shingle_sets, similarity, tile_shingles)
    )

    candidate = struct(col("id").isNull().alias("unnamed"), "id", "digest").alias(
        "candidate"
    )
    clustered = materialize(
        with_components(
            nodes.select("node", "digest", "sketch.n_shingles", candidate), edges
        )
    )
    representatives = clustered.groupBy("component").agg(
        F.min("candidate").alias("leader"), count("*").alias("texts")
    )
    with_representatives = lookup_join(
        clustered, representatives.where(col("texts") > 1), ["component"], "left"
    )
    return with_representatives.select(
        "digest", "n_shingles", coalesce("leader", "candidate").alias("leader")
    )


def _assign_bucket_hubs(nodes: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of every bucket it shares with other nodes. A node may be its own hub.

    The hub is the member with the most collisions across all its buckets, so it is likely central to a cluster.
    """
    banded = nodes.select(
        "node", explode(similarity.buckets(col("sketch.registers"))).alias("bucket")
    )
    collisions = lookup_join(
        banded, banded.groupBy("bucket").count().where(col("count") > 1), ["bucket"]
    )
    members = materialize(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("hub")
    )
    return materialize(
        lookup_join(members, hubs, ["bucket"]).select("node", "hub").distinct()
    )


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``node``, ``sketch`` and ``shingles`` for the given nodes, using one representative row per node."""
    node_keys = nodes.select(xxhash64("digest", "id").alias("key")).distinct()
    matched_texts = lookup_join(
        texts.withColumn("key", xxhash64("digest", "id")),
        node_keys,
        ["key"],
        "left_semi",
    )
    node_texts = matched_texts.dropDuplicates(["digest"]).join(nodes, "digest")
    return materialize(
        node_texts.select(
            "node", "sketch", similarity.shingles("text").alias("shingles")
        )
    )


def _find_hub_edges(
    candidate_pairs: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return verified node-to-hub edges. Full shingle sets are joined only for pairs that pass the sketch filter."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        node_values = shingle_sets.select("node", column)
        hub_values = lookup_join(
            node_values.toDF("hub", "of_hub"), pairs.select("hub").distinct(), ["hub"]
        )
        return lookup_join(
            lookup_join(node_values, pairs, ["node"]), hub_values, ["hub"]
        )

    with_sketches = join_both_sides(candidate_pairs, "sketch")
    filtered_pairs = materialize(
        with_sketches.where(similarity.may_link("sketch", "of_hub")).select(
            "node", "hub"
        )
    )
    verified_pairs = join_both_sides(filtered_pairs, "shingles").where(
        similarity.links("shingles", "of_hub")
    )
    return verified_pairs.select("node", col("hub").alias("neighbour"))


def _find_unresolved_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the members that could still match another cluster in their star, with their tile ``weight``.

    A member is pruned if an upper bound on its similarity is below the threshold. The bound assumes that the star's
    smallest set contains every shingle the member shares with any other cluster. As a result, texts that collide
    only because of a common passage are never compared.
    """
    spans_clusters = (F.min("label") < F.max("label")).alias("mixed")
    unresolved_stars = (
        members.groupBy("hub")
        .agg(spans_clusters, F.min("n_shingles").alias("smallest"))
        .where("mixed")
    )
    members = lookup_join(members, unresolved_stars.drop("mixed"), ["hub"])
    labelled_sets = lookup_join(
        shingle_sets, members.select("node", "label").distinct(), ["node"]
    )
    shingles = labelled_sets.select(
        "node", "label", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_clusters).where("mixed").select("shingle")
    )
    overlap_counts = (
        lookup_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    can_reach_threshold = similarity.reaches(
        col("count"), col("n_shingles") + col("smallest")
    )
    weight = greatest("n_shingles", lit(_MIN_MEMBER_WEIGHT)).alias("weight")
    return materialize(
        members.join(overlap_counts, "node")
        .where(can_reach_threshold)
        .select("hub", "node", "label", weight)
    )


def _find_cross_cluster_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: ShingleSimilarity,
    tile_shingles: int,
) -> DataFrame:
    """Return the edges between different clusters within each star.

    Members outside the star's largest cluster (the minority) are hash-partitioned into the first ``stray_parts``
    blocks, and the largest cluster into the remaining ``main_parts``. Each tile compares one minority block with
    itself or with one later block.
    """
    cluster_weights = members.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = cluster_weights.groupBy("hub").agg(
        F.max(struct("weight", "label"))["label"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("stray_parts"),
        ceil(F.max("weight") / tile_shingles).alias("main_parts"),
    )
    num_minority_blocks, num_main_blocks, block, other_block = (
        col(name) for name in ("stray_parts", "main_parts", "part", "other")
    )
    is_minority = col("label") != col("largest")
    node_hash = xxhash64("node")
    replicated = (
        lookup_join(
            shingle_sets,
            lookup_join(members, layouts.where(num_minority_blocks > 0), ["hub"]),
            ["node"],
        )
        .withColumn(
            "part",
            when(is_minority, pmod(node_hash, num_minority_blocks)).otherwise(
                num_minority_blocks + pmod(node_hash, num_main_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    num_minority_blocks
                    - 1
                    + when(is_minority, num_main_blocks).otherwise(0),
                )
            ),
        )
    )
    member = struct(
        "label",
        "sketch",
        "shingles",
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
    )
    tile_key = ["hub", "low", "high"]
    tile_members = replicated.select(
        "hub", least(block, other_block), greatest(block, other_block), member
    ).toDF(*tile_key, "member")
    tiles = (
        repartition_for_fanout(tile_members, *tile_key)
        .groupBy(*tile_key)
        .agg(collect_list("member").alias("members"))
    )
    return tiles.select(inline(similarity.links_within("members"))).distinct()
