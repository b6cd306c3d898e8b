"""End-to-end tests of the five pipeline stages on a synthetic corpus with a test case for each stage."""

from collections import Counter

import corpus_pipeline
from stormcell.storage import materialize
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words_of,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = [
        f"passage{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    ]
    line = generate_text("line", 8)
    clean_texts = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(60)}
    shared_passage_texts = {
        doc_id: f"{generate_text(doc_id, 300)} {' '.join(passage)} {generate_text(-doc_id, 50)}\n{line}"
        for doc_id in (60, 61)
    }
    texts_to_drop = {
        70: None,
        71: "",
        72: "12 34 !!",
        80: clean_texts[0],
        81: replace_random_words(clean_texts[59], 1, 0),
        90: line,
    }
    input_texts = clean_texts | shared_passage_texts | texts_to_drop
    rows = [
        (n, text, "xx" if n % 9 else None, ["a", "b", None][n % 3])
        for n, text in input_texts.items()
    ]
    with_clashing_columns(create_documents_df(spark, [*rows, rows[5]])).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize(
                stage(
                    spark, stage_outputs[-1] if stage_outputs else docs, str(tmp_path)
                )
            )
        )
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    identified_rows, near_dedup_rows, substring_dedup_rows, mixed_rows, chunks = (
        df.collect() for df in stage_outputs
    )

    assert sorted(row.doc_id for row in identified_rows) == sorted(
        [*clean_texts, *shared_passage_texts, 5, 80, 81, 90]
    )
    assert {row.lang for row in identified_rows} == {"xx"}
    assert sorted(row.doc_id for row in near_dedup_rows) == [
        *clean_texts,
        *shared_passage_texts,
        90,
    ]

    texts = {row.doc_id: row.text for row in substring_dedup_rows}
    assert texts == clean_texts | {60: shared_passage_texts[60], 61: texts[61]} and all(
        row.n_chars == len(row.text) for row in substring_dedup_rows
    )
    assert texts[61] == f"{generate_text(61, 300)} {generate_text(-61, 50)}\n"

    assert_clashing_columns_preserved(mixed_rows)
    word_counts = Counter(row.source for row in mixed_rows for _ in words_of(row.text))
    assert word_counts["a"] > 1.8 * word_counts["b"] > 2.2 * word_counts[None] > 0
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
