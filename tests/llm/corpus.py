"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "serial",
    "id",
    "digest",
    "count",
    "node",
    "label",
    "spans",
    "text_hash",
    "host",
    "vote",
    "first",
    "offset",
    "values",
    "_range",
    "_salt",
    "a.b",
    "with space",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "İi ẞß Éé ́ ⚡ 漢字 nbsp",
    "nul\0byte \0",
    "a\x0bb\x0cc\x1cd\x85e",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo pé zu"
) -> str:
    """Generate a line of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace randomly chosen words in the text with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def remove_repeats_brute_force(
    texts: Iterable[str], passage_words: int = 50
) -> list[str]:
    """Remove lines and word windows already seen in an earlier text or, without overlap, earlier in the same text."""
    seen_lines = set()
    seen_windows = set()
    cleaned = []
    for text in texts:
        raw_tokens = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text)
        words, duplicate_positions = [], set()
        for line in (tuple(words_of(line)) for line in text.lower().split("\n")):
            if line in seen_lines:
                duplicate_positions.update(range(len(words), len(words) + len(line)))
            seen_lines.add(line)
            words += line
        windows = [
            tuple(words[i : i + passage_words])
            for i in range(len(words) - passage_words + 1)
        ]
        duplicate_positions.update(
            *(
                range(i, i + passage_words)
                for i, window in enumerate(windows)
                if window in seen_windows
            )
        )
        first_positions = {}
        for i, window in enumerate(windows):
            if first_positions.setdefault(window, i) + passage_words <= i:
                duplicate_positions.update(range(i, i + passage_words))
        seen_windows.update(windows)
        leading_whitespace = text[: len(text) - sum(map(len, raw_tokens))]
        cleaned.append(
            leading_whitespace
            + "".join(
                token
                for i, token in enumerate(raw_tokens)
                if i not in duplicate_positions
            )
        )
    return cleaned


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple | str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from plain texts (assigned IDs from 0) or (doc_id, text, lang, source) tuples."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_records = [
        (*row, *["xx", "web"][len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in records
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, full_records).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
