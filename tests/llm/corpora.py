"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, lit, xxhash64

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n\n\n\n",
    "one",
    "Two WORDS",
    "nul\x00inside and no\xa0break wide\x1cseparator\x85next",
    "İstanbul ÄÖÜ ẞ ǅ 😀 漢字 é",
]

# Names that collide with the operators' intermediate and output columns, plus some edge cases.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "digest",
    "size",
    "Spans",
    "kept",
    "found",
    "start",
    "a.b",
    "_salt",
]


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "ou", "ing", "re", "on", "st", "é", "ly", "ch", "ti"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = [
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    ]
    return "\n".join(line.capitalize() + "." for line in lines)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def load_sample_rows(data_dir: Path) -> list[tuple]:
    """Load (doc_id, text) rows from a sample directory, sorted by ID."""
    docs = pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    return [(doc["doc_id"], doc["text"]) for doc in docs]


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Build shuffled rows, adding edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = [(3 * i - 4, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    rows += [
        rows[0],
        (rows[1][0], generate_text(901, 40)),
        (None, texts[0]),
        (None, generate_text(902, 40)),
    ]
    return random.Random(0).sample(rows, len(rows))


def table(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(3)
    return docs.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def sort_distinct_documents(spark: SparkSession, rows: Sequence[tuple]) -> list[tuple]:
    """Return the distinct documents sorted by ID (nulls last), then by text hash."""
    docs = table(spark, rows).select("doc_id", "text").distinct()
    sorted_df = docs.orderBy(
        asc_nulls_last("doc_id"), xxhash64(coalesce("text", lit("")))
    )
    return [tuple(row) for row in sorted_df.collect()]


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to sorted tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=repr)
