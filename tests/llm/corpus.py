"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "_row",
        "page",
        "site",
        "kept",
        "score",
        "size",
        "copies",
        "spans",
        "blob",
        "label",
        "row_key",
    ),
    *("address", "weight", "_salt", "_key", "group", "lines", "recipe", "a.b"),
)


def random_text(
    seed: int, num_words: int = 60, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate a text of random words, in which short words recur frequently like stop words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with out-of-vocabulary words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = "".join(rng.choices("wxyzqj", k=8))
    return " ".join(words)


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``make_documents_table``, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    return spark.createDataFrame(make_documents_table(rows)).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank, non-ASCII and very long texts, and duplicate ids and rows."""
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "", ""),
        (first_id + 2, " \t\r\n\n", "aa", "odd"),
        (first_id + 3, "12 345 !?", "aa", "odd"),
        (first_id + 4, "漢字 😀 İstanbul \x00 Ünïcode 𐐀𐐁", None, "ödd"),
        (first_id + 5, random_text(900_001, 30_000), "aa", "odd"),
        (first_id + 6, "z" * 600_000, None, None),
        (first_id + 7, random_text(900_002), "aa", "odd"),
        (first_id + 7, random_text(900_002), "aa", "odd"),
        (first_id + 7, random_text(900_003), "aa", "odd"),
        (None, random_text(900_004), "aa", "odd"),
        (None, None, None, None),
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, independent of partitioning."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
