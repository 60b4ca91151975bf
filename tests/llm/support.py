"""Small test corpora and pure-Python reference implementations for the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "digest",
    "kept",
    "size",
    "node",
    "host",
    "count",
    "rank",
    "length",
    "shard",
    "word",
    "bits",
    "measures",
    "start",
    "_range",
    "odd.name",
    "block",
    "place",
    "n_chars",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words. Texts with different seeds have no phrase in common."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase + "éñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = "") -> str:
    """Return ``text`` with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build documents from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "site.example")[:3] for row in rows]
    docs = spark.createDataFrame(padded_rows, "doc_id long, text string, source string")
    return docs.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", ""),
    (3, " \t\n\r\x0b\x0c", "site.example"),
    (4, generate_text("twice", 80), "site.example"),
    (4, generate_text("twice", 80), "site.example"),
    (4, generate_text("same id", 80), None),
    (None, generate_text("no id", 80), "site.example"),
    (None, None, None),
    (
        -(2**63),
        "Ünï\x00cöde   İ 😀 ▁ 日本語 " + generate_text("signs", 60),
        "site.example",
    ),
    (2**63 - 1, generate_text("very long", 400_000), "site.example"),
]


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
