"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["gronkwitt", "snurfblat", "plixwart", "quaggor"]
SYLLABLES = [
    "ba",
    "ke",
    "lo",
    "mi",
    "nu",
    "ré",
    "sa",
    "ti",
    "vo",
    "zü",
    "da",
    "pe",
    "go",
    "ha",
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row count cut spans removed kept shard segment offset piece cluster n_tokens total serial fingerprint root "
    "copy component_id lines removed_lines host content profile score predicted toxic word held_out _lane a.b"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int, per_line: int = 40) -> str:
    tokens = words(rng, count)
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, count, per_line)
    )


def insulting(rng: random.Random, count: int) -> str:
    tokens = words(rng, count)
    for _ in range(3 + count // 50):
        tokens.insert(rng.randrange(count), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (row[0], row[1], None, row[2] if len(row) > 2 else "web", len(row[1] or ""))
        for row in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_rows(long_words: int = 40_000) -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate id and a duplicate row."""
    rng = random.Random(3)
    duplicate_row = (7, prose(rng, 120), "web")
    return [
        (0, None, "web"),
        (1, "", None),
        (2, " \t\r\n\x0b\x0c ", "web"),
        (None, prose(rng, 90), "web"),
        (None, prose(rng, 70), None),
        (None, None, None),
        (3, prose(rng, long_words), "books"),
        (4, "One", "web"),
        (5, "Two WORDS  İ\x00ß 😀", "web"),
        (6, prose(rng, 80), "web"),
        (6, prose(rng, 85), "books"),
        duplicate_row,
        duplicate_row,
        (8, "語" * 700, "web"),
        (
            -9,
            " lead # and $ trail <b> \n\n again again again again\n again again again again\n",
            "web",
        ),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
