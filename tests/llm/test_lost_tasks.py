"""Tests that operator output is unaffected by input partitioning and by retries of the tasks that read the input."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, reflect, when

from stormcell.llm.importance import gumbel_top_k, with_log_weights
from stormcell.llm.language_id import fit_text_model, identify_languages
from stormcell.llm.mixing import assign_round_robin_weights, mix_sources
from stormcell.llm.near_dedup import near_duplicate_classes
from stormcell.llm.packing import pack_documents
from stormcell.llm.ppm import score_documents
from stormcell.llm.queries import END_ID, load_word_encoder
from stormcell.llm.sharding import assign_shards
from stormcell.llm.substring_dedup import remove_repeats
from stormcell.storage import materialize
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)

OPERATORS = {
    "languages": lambda docs: identify_languages(
        docs, fit_text_model(docs), *map(col, ["text", "lang", "source"])
    ),
    "near_copies": near_duplicate_classes,
    "repeats": remove_repeats,
    "resampling": lambda docs: gumbel_top_k(
        with_log_weights(docs, docs.where("source = 'a'")), k=30
    ),
    "scores": lambda docs: score_documents(
        docs, col("doc_id") % 4 > 0, order=2, head_size=100
    ),
    "mix": lambda docs: mix_sources(docs, assign_round_robin_weights(docs, [5, 2, 1])),
    "shards": lambda docs: assign_shards(docs, ["n_chars", "source"], shards=3),
    "packing": lambda docs: pack_documents(
        docs, load_word_encoder(docs.sparkSession), END_ID
    ),
}


def inject_task_failures(docs: DataFrame) -> DataFrame:
    """Return the same rows, but fail a task's first attempt (detected by thread name) on every tenth document's text."""
    is_first_attempt = reflect(lit("java.lang.Thread"), lit("currentThread")).rlike(
        r"task \d+\.0 in stage"
    )
    failure = when(
        (col("doc_id") % 10 == 9) & is_first_attempt, raise_error("lost on purpose")
    )
    return docs.withColumn("text", failure.otherwise(col("text")))


def count_failed_tasks(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        info.numFailedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.fixture
def job_group(spark, request):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", request.node.nodeid)
    yield request.node.nodeid
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unaffected_by_task_retries_and_partitioning(spark, job_group, name):
    originals = [generate_text(i, 150 + i) for i in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *originals[:5],
        *(replace_random_words(text, 2, 0) for text in originals[:20]),
    ]
    rows = [
        (doc_id, text, "xx", ["a", "a", "b", None][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    expected = collect_rows(
        OPERATORS[name](materialize(create_documents_df(spark, rows, partitions=1)))
    )
    assert (
        collect_rows(
            OPERATORS[name](
                inject_task_failures(
                    materialize(create_documents_df(spark, rows, partitions=4))
                )
            )
        )
        == expected
    )
    assert expected and count_failed_tasks(spark, job_group) > 0
