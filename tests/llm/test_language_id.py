"""Tests for language identification, using synthetic languages, pages and URLs."""

import pytest
from pyspark.sql.functions import col, regexp_replace, trim

from stormcell.llm import markup
from stormcell.llm.language_id import EvidenceConfig, fit_text_model, identify_languages
from tests.building import make_df, collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

SYLLABLES = {
    "de": "sch ung ei kä ber an",
    "en": "th ing er ou wh an",
    "fr": "eau oi è que ier an",
}


def collect_identified_languages(docs, model, evidence_config=EvidenceConfig()):
    result_df = identify_languages(
        docs, model, col("text"), col("lang"), col("source"), evidence_config
    )
    return result_df.orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (0, generate_text(lang, 3_000, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    return fit_text_model(
        create_documents_df(
            spark, [*labelled_rows, (1, "without a label", None), (2, None, "EN-gb")]
        )
    )


@pytest.fixture(scope="module")
def twins(spark):
    """Fit a model in which the word ``both`` is equally likely in two languages."""
    return fit_text_model(
        create_documents_df(
            spark, [(0, "both xxxx " * 50, "de"), (1, "both yyyy " * 50, "fr")]
        )
    )


def test_classifies_held_out_texts_despite_conflicting_metadata(spark, model):
    langs = [*["de"] * 60, *SYLLABLES] * 2
    rows = [
        (n, generate_text(n, 25, SYLLABLES[lang]).upper(), "de", "host.example.de")
        for n, lang in enumerate(langs)
    ]
    result = collect_identified_languages(create_documents_df(spark, rows), model)
    assert model.languages == ("de", "en", "fr", "und")
    assert [(row.language, row.text_language, row.kept) for row in result] == [
        (lang, lang, True) for lang in langs
    ]


def test_declared_language_and_tld_multiply_odds(spark, twins):
    hints = [
        (None, "example.com"),
        ("FR-ca", "example.com"),
        (None, "example.at"),
        ("fr", "example.de"),
    ]
    docs = create_documents_df(
        spark, [(doc_id, "both " * 20, *hint) for doc_id, hint in enumerate(hints)]
    )
    result = collect_identified_languages(docs, twins, EvidenceConfig(smoothing=1e12))
    assert [row.confidence for row in result] == pytest.approx(
        [1 / 2, 20 / 21, 5 / 6, 20 / 25]
    )
    assert [row.language for row in result[1:]] == ["fr", "de", "fr"] and not result[
        0
    ].kept


def test_leave_one_out_prior_backs_off_from_host_to_domain_to_tld(spark, twins):
    unambiguous = (
        [("yyyy", "fr.one.example")] * 30
        + [("xxxx", "de.one.example")] * 10
        + [("xxxx", "two.example")] * 20
    )
    ambiguous = ("both", "de.one.example")
    docs = create_documents_df(
        spark,
        [
            (n, f"{word} " * 20, None, host)
            for n, (word, host) in enumerate([ambiguous, *unambiguous])
        ],
    )

    de_prior = fr_prior = 1 / 3
    for de_votes, fr_votes in [(20, 0), (0, 30), (10, 0)]:
        total = de_votes + fr_votes + 10
        de_prior = (de_votes + 10 * de_prior) / total
        fr_prior = (fr_votes + 10 * fr_prior) / total
    page = collect_identified_languages(docs, twins)[0]
    assert (page.language, page.confidence) == (
        "de",
        pytest.approx(de_prior / (de_prior + fr_prior)),
    )


def test_handles_edge_case_rows(spark, model):
    unidentifiable_texts = [
        None,
        "",
        " \n",
        "12 345 !!!",
        "th#### ing$$$$",
        "漢字 не язык ⚡",
    ]
    english_texts = [
        generate_text("long", 200_000, SYLLABLES["en"]),
        *[generate_text("twice", 30, SYLLABLES["en"])] * 2,
    ]
    rows = [
        *((None, text, None, None) for text in english_texts),
        *((1, text, "en", "") for text in unidentifiable_texts),
    ]
    result = collect_identified_languages(
        with_clashing_columns(create_documents_df(spark, rows)), model
    )
    assert_clashing_columns_preserved(result)
    assert [(row.language, row.kept) for row in result] == [("en", True)] * 3 + [
        ("und", False)
    ] * len(unidentifiable_texts)


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert collect_identified_languages(create_documents_df(spark, []), model) == []
    (row,) = collect_identified_languages(
        create_documents_df(spark, ["some words"]),
        fit_text_model(create_documents_df(spark, [])),
    )
    assert (row.language, row.kept) == ("und", False)


def test_extracts_host_declared_language_and_visible_text(spark):
    pages = [
        (
            1,
            "HTTPS://me@A.example.:80/x",
            '<HTML data-lang=x xml:lang="pt-BR"><script>"</p>"</script>a&amp;<b>b<!-- c',
        ),
        (
            2,
            "//b.example?q=//c",
            "<html><meta content='de' http-equiv=Content-Language><nav>x</nav>1 < 2<p lang=fr>",
        ),
        (3, "no address", "<html lang=''><style>p {}"),
        (4, None, None),
    ]
    visible_text = trim(regexp_replace(markup.extract_visible_text("html"), " +", " "))
    parsed_df = make_df(spark, "page long, url string, html string", pages).select(
        "page",
        markup.extract_host("url"),
        markup.extract_declared_language("html"),
        visible_text,
    )
    assert collect_rows(parsed_df) == [
        (1, "A.example", "pt", "a b"),
        (2, "b.example", "de", "1 < 2"),
        (3, None, None, ""),
        (4, None, None, None),
    ]
