"""Reading a document's text and identity, and applying decisions with built-in functions alone."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.staging import stage
from markledger.pruning import split_by_bloom_filter


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """The text as valid UTF-8, with null read as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Tells rows apart even if their ids are equal or null. Keys sort by id, null ids last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        doc_id(),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def attach_text(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``text`` to the rows of ``wanted``, a stored table with a ``row_key``.

    Up to some ten million wanted rows, few other texts are shuffled. Past that, the exact join
    does more and more of the work. A document that repeats is picked once.
    """
    likely, _ = split_by_bloom_filter(
        docs.select(row_key(), sanitize_text()), wanted, ["row_key"]
    )
    return (
        likely.groupBy("row_key")
        .agg(F.min("text").alias("text"))
        .join(wanted, "row_key")
    )


def select_kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One whole row of ``docs`` for each ``row_key`` that is ``kept``, given a verdict per row.

    Most documents are kept and occur once. As far as a bit set can tell them from the others, they
    stay where they are. Rows that agree in id and text are reduced to one before they are shuffled.
    If they differ elsewhere, the choice is arbitrary but the same in every run.
    """
    keys = verdicts.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    touched = stage(keys.filter("NOT kept OR n > 1"), "touched")
    rows = docs.select(row_key(), F.struct("*").alias("row"))
    likely, untouched = split_by_bloom_filter(rows, touched, ["row_key"])
    others = F.to_json(F.col("row").dropFields("text"))
    single = likely.groupBy("row_key").agg(F.min_by("row", others).alias("row"))
    kept = single.join(touched.filter("NOT kept"), "row_key", "left_anti")
    return untouched.select("row.*").union(kept.select("row.*"))
