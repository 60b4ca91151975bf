"""Vertical partitioning of n-gram sets: overlaps are computed per fragment and then summed.

N-grams that occur in exactly the same sets always match together, so they are collapsed into one
*atom* whose *weight* is the n-gram count. A shared passage or template therefore becomes a single
atom regardless of its length. Atoms are globally ordered by ascending frequency, then descending
weight, and partitioned into one fragment per weight and log2 frequency bucket. Each set is split
into one *segment* per fragment, so no step needs to colocate two complete sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.llm.staging import stage
from markledger.pruning import split_by_bloom_filter
from markledger.relational import lookup


def alias_join_side(df: DataFrame, side: str, *shared_cols: str) -> DataFrame:
    """Rename ``node`` to ``side`` and suffix the other columns with it, except ``shared_cols``."""
    renames = {
        column: f"{column}_{side}" for column in df.columns if column not in shared_cols
    }
    return df.withColumnsRenamed(renames | {"node": side})


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity for a link, checked using integer arithmetic."""

    percent: int

    def covers(self, overlap: Column) -> Column:
        """Check whether a set of ``size`` n-grams could meet the threshold with this overlap."""
        return 100 * overlap >= self.percent * F.col("size")

    def suffices(
        self, overlap: Column, size_a_col: str = "size_a", size_b_col: str = "size_b"
    ) -> Column:
        """Check whether two sets of the given sizes meet the threshold with this overlap."""
        return 100 * overlap >= self.percent * (
            F.col(size_a_col) + F.col(size_b_col) - overlap
        )


def _build_atoms(postings: DataFrame) -> DataFrame:
    """Return the ``fragment`` and ``weight`` of each atom, keyed by its minimum ``shingle``.

    N-grams that occur in only one set cannot contribute to an overlap and are dropped. The rest
    are grouped by the minimum node, length and 64-bit digest of their posting list.
    """
    posting_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("digest"),
    )
    atom_groups = posting_stats.filter("sets > 1").groupBy("sets", "first", "digest")
    frequency_bucket = F.length(F.bin("sets")).cast("long")
    fragment = (F.shiftleft(frequency_bucket, 32) - F.col("weight")).alias("fragment")
    atoms = atom_groups.agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("weight")
    )
    return atoms.select("shingle", fragment, "weight")


@dataclass(frozen=True)
class Fragments:
    """Materialized ``segments`` of the sets that share enough n-grams to meet the threshold."""

    segments: DataFrame
    threshold: JaccardThreshold

    @classmethod
    def of(cls, shingle_sets: DataFrame, threshold: JaccardThreshold) -> Fragments:
        """Build fragments from a materialized table of each ``node``'s distinct ``shingles``."""
        size = F.size("shingles").cast("long").alias("size")
        postings = shingle_sets.select(
            "node", size, F.explode("shingles").alias("shingle")
        )
        atoms = stage(_build_atoms(postings), "atoms")
        # Only each atom's representative n-gram is needed, so most postings skip a second shuffle.
        candidate_postings, _ = split_by_bloom_filter(postings, atoms, ["shingle"])
        node_window = Window.partitionBy("node")
        suffix_window = node_window.orderBy(F.desc("fragment"))
        segments = (
            lookup(candidate_postings, atoms, ["shingle"], "inner")
            .groupBy("node", "size", "fragment", "weight")
            .agg(F.sort_array(F.collect_list("shingle")).alias("segment"))
            .withColumn("atoms", F.sum(F.size("segment")).over(suffix_window))
            .withColumn(
                "ngrams", F.sum(F.size("segment") * F.col("weight")).over(suffix_window)
            )
            .withColumn("shared", F.max("ngrams").over(node_window))
        )
        candidate_segments = segments.filter(threshold.covers(F.col("shared"))).drop(
            "shared"
        )
        return cls(stage(candidate_segments, "segments"), threshold)

    def ordered_atoms(self) -> DataFrame:
        """Return each set's atoms with the counts after each: ``atoms_left``, ``ngrams_left``."""
        position = F.col("offset") + 1
        return self.segments.select(
            "*", F.posexplode("segment").alias("offset", "atom")
        ).select(
            "node",
            "size",
            "atom",
            "weight",
            (F.col("atoms") - position).alias("atoms_left"),
            (F.col("ngrams") - position * F.col("weight")).alias("ngrams_left"),
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) that meet the threshold, with their ``overlap``.

        ``pairs`` must not contain duplicates.
        """
        segments = self.segments.select("node", "size", "fragment", "weight", "segment")
        a_segments = pairs.join(alias_join_side(segments, "a", "fragment"), "a")
        segment_pairs = lookup(
            a_segments,
            alias_join_side(segments, "b", "fragment"),
            ["b", "fragment"],
            "inner",
        )
        fragment_overlap = F.size(F.array_intersect("segment_a", "segment_b")) * F.col(
            "weight_a"
        )
        overlap = F.sum(fragment_overlap).alias("overlap")
        pair_overlaps = segment_pairs.groupBy(*pairs.columns, "size_a", "size_b").agg(
            overlap
        )
        return stage(
            pair_overlaps.filter(self.threshold.suffices(F.col("overlap"))), "links"
        )
