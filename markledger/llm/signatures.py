"""Candidate pair generation for a set similarity join that preserves connected components.

A *signature* is a sequence of atoms, from any fragments, that could be the first atoms a set shares
with a linked set. Each set has one index *entry* per signature, recording the n-grams ``matched``
so far. Those plus the remaining n-grams give ``reach``, an upper bound on the overlap. The smaller
set of a pair must be a *host*: an entry whose bound meets the threshold for a set of the same size.
Every link therefore joins a host to another entry with the same signature.

Signatures start with one atom, which is standard prefix filtering. Then, in each pass:

1. Every entry is compared with one or two hosts of its signature. This takes linear time and
   connects most near-duplicates.
2. Components are merged along the links found. Pairs within a component are skipped from then on.
3. A signature with few remaining pairs has them all verified. A skewed one is extended by an atom,
   which splits its entries, unless the child signatures would have more pairs in total than it has.

Once the remaining pairs cost less than another pass, they are all verified. There is no cap: where
neither merging nor longer signatures help, the work is quadratic and the result is still exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.graphs import connected_components, relabel_nodes
from markledger.llm.fragments import Fragments, alias_join_side
from markledger.llm.staging import stage
from markledger.relational import lookup

_PAIR_COLUMNS = ("a", "b", "component_a", "component_b")
_PARTNER_COLUMNS = ("node", "component", "size", "reach")
# Launching a task for another pass costs more than this many comparisons.
_COMPARISONS_PER_TASK = 500


def _distinct_pairs(meetings: DataFrame) -> DataFrame:
    """Return the distinct pairs that span two components, with the smaller node id as ``a``."""
    endpoints = [F.array(side, f"component_{side}") for side in "ab"]
    a, b = F.least(*endpoints), F.greatest(*endpoints)
    cross_component_df = meetings.filter("component_a != component_b")
    return (
        cross_component_df.select(a[0], b[0], a[1], b[1])
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )


def _total_comparisons() -> Column:
    """Sum the comparison count ``meetings`` once per signature, though every entry repeats it."""
    return F.sum(F.col("meetings") / F.col("members"))


class PairSearch:
    """Finds links between the sets of ``fragments``: all, or enough to give the same components."""

    def __init__(self, fragments: Fragments) -> None:
        self._fragments = fragments
        self._threshold = fragments.threshold

    def all_links(self) -> DataFrame:
        """Return every link. The output is quadratic in the number of near-duplicates of a text."""
        entries = self._with_hosts(self._first_entries()).withColumn(
            "in_main", F.lit(False)
        )
        return self._fragments.links(_distinct_pairs(self._meetings(entries)))

    def components(self) -> DataFrame:
        """Return the ``node`` and connected ``component`` of each set."""
        labels_df = self._fragments.segments.select(
            "node", F.col("node").alias("component")
        ).distinct()
        for mapping_df in self._fusions():
            labels_df = relabel_nodes(labels_df, "component", mapping_df)
        return labels_df

    def _fusions(self) -> Iterator[DataFrame]:
        """Yield a mapping from old to merged component labels for each pass that finds links."""
        entries = self._with_hosts(self._first_entries())
        skewed_df = None
        pending_pairs = []
        num_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        comparison_budget = max(entries.count(), num_partitions * _COMPARISONS_PER_TASK)
        while True:
            for mapping_df in self._fuse(self._probes(entries), *pending_pairs):
                yield mapping_df
                entries = relabel_nodes(entries, "component", mapping_df)
            unresolved_df = self._unsettled(entries)
            (num_comparisons,) = unresolved_df.agg(_total_comparisons()).first()
            if not num_comparisons:
                return
            if num_comparisons <= comparison_budget:
                yield from self._fuse(self._meetings(unresolved_df))
                return
            to_verify_df, skewed_df = self._divide(unresolved_df, skewed_df)
            pending_pairs = [self._meetings(to_verify_df)]
            entries = self._with_hosts(self._lengthened(skewed_df))

    def _fuse(self, *meetings: DataFrame) -> Iterator[DataFrame]:
        links_df = self._fragments.links(
            _distinct_pairs(reduce(DataFrame.union, meetings))
        )
        if not links_df.isEmpty():
            edges_df = links_df.select("component_a", "component_b").toDF("a", "b")
            yield stage(connected_components(edges_df, stage), "fusion")

    def _entries(self, atoms_df: DataFrame) -> DataFrame:
        """Build index entries by appending each ``atom`` to its ``parent`` signature."""
        matched = F.col("matched") + F.col("weight")
        entries = atoms_df.select(
            F.xxhash64("parent", "atom").alias("signature"),
            *("parent", "node", "component", "size", "atoms_left"),
            matched.alias("matched"),
            (matched + F.col("ngrams_left")).alias("reach"),
        )
        is_host = self._threshold.suffices(F.col("reach"), "size", "size")
        return entries.filter(self._threshold.covers(F.col("reach"))).withColumn(
            "is_host", is_host
        )

    def _first_entries(self) -> DataFrame:
        zero = F.lit(0).cast("long")
        initial_columns = {"parent": zero, "matched": zero, "component": F.col("node")}
        return self._entries(
            self._fragments.ordered_atoms().withColumns(initial_columns)
        )

    def _lengthened(self, entries: DataFrame) -> DataFrame:
        prefixes_df = entries.selectExpr(
            "signature AS parent",
            "node",
            "component",
            "matched",
            "smallest",
            "atoms_left AS after",
        )
        max_overlap = F.col("matched") + F.col("weight") + F.col("ngrams_left")
        next_atoms_df = prefixes_df.join(
            self._fragments.ordered_atoms(), "node"
        ).filter("atoms_left < after")
        viable_df = next_atoms_df.filter(
            self._threshold.suffices(max_overlap, "size", "smallest.size")
        )
        return stage(self._entries(viable_df), "entries")

    def _with_hosts(self, entries: DataFrame) -> DataFrame:
        """Add each signature's ``smallest`` and ``central`` host; drop entries that can match none.

        The central host has skipped the smallest fraction of its n-grams. Among near-duplicates,
        that is the original.
        """
        closeness = (F.col("reach") / F.col("size")).alias("closeness")
        hosts_by_signature = entries.filter("is_host").groupBy("signature")
        representatives_df = hosts_by_signature.agg(
            F.min(F.struct("size", "node", "component")).alias("smallest"),
            F.max(F.struct(closeness, *_PARTNER_COLUMNS)).alias("central"),
        )
        joined_df = lookup(entries, representatives_df, ["signature"], "inner")
        can_match = self._threshold.suffices(F.col("reach"), "size", "smallest.size")
        return stage(joined_df.filter(can_match), "hosted")

    def _probes(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with its central host, and with the smallest if the signature links them.

        Two sets with no overlap after a signature share no longer signature. If they are linked,
        the signature also links each of them to its smallest host, so they are connected here.
        """
        overlaps = {
            "central": F.least("reach", "central.reach"),
            "smallest": F.col("matched"),
        }
        candidate_hosts = (
            F.when(
                self._threshold.suffices(overlap, "size", f"{host}.size"),
                F.struct(f"{host}.node", f"{host}.component"),
            )
            for host, overlap in overlaps.items()
        )
        pairs_df = entries.select(
            "node", "component", F.explode(F.array(*candidate_hosts)).alias("host")
        )
        return pairs_df.select("node", "host.node", "component", "host.component").toDF(
            *_PAIR_COLUMNS
        )

    def _unsettled(self, entries: DataFrame) -> DataFrame:
        """Return the entries of signatures that still have pairs outside their main component.

        ``meetings`` counts those pairs in both directions. ``is_crowded`` marks a skewed signature,
        where that count exceeds its entries plus the estimated entries from extending it.
        """
        percent = self._threshold.percent
        min_overlap = (
            (F.col("size") + F.col("smallest.size")) * percent / (100 + percent)
        )
        skippable_fraction = F.try_divide(
            F.col("reach") - min_overlap, F.col("reach") - F.col("matched")
        )
        num_extensions = F.least(
            1 + skippable_fraction * F.col("atoms_left"), F.col("atoms_left")
        )
        component_stats_df = entries.groupBy("signature", "component").agg(
            F.count("*").cast("double").alias("members"),
            F.count_if("is_host").alias("hosts"),
            F.sum(1 + num_extensions).alias("growth"),
        )
        internal_pairs = F.col("hosts") * F.col("members")
        num_comparisons = F.sum("hosts") * F.sum("members") - F.max(internal_pairs)
        signature_stats_df = component_stats_df.groupBy("signature").agg(
            F.count("*").alias("components"),
            F.sum("members").alias("members"),
            num_comparisons.alias("meetings"),
            (num_comparisons > F.sum("growth")).alias("is_crowded"),
            F.max_by("component", internal_pairs).alias("main"),
        )
        unresolved_df = lookup(
            entries, signature_stats_df.filter("components > 1"), ["signature"], "inner"
        )
        in_main = F.col("component") == F.col("main")
        return stage(
            unresolved_df.withColumn("in_main", in_main).drop("central"), "unsettled"
        )

    def _divide(
        self, entries: DataFrame, parents: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split entries into those to verify exhaustively now and those whose signature to extend.

        Where extending a signature in ``parents`` did not reduce the number of comparisons, the
        parent is verified instead of its children.
        """
        if parents is None:
            return entries.filter("NOT is_crowded"), entries.filter("is_crowded")
        child_comparisons = _total_comparisons().alias("in_parts")
        child_costs_df = entries.groupBy(F.col("parent").alias("signature")).agg(
            child_comparisons
        )
        parent_costs_df = parents.select("signature", "meetings").distinct()
        unimproved_df = (
            parent_costs_df.join(child_costs_df, "signature")
            .filter("in_parts >= meetings")
            .select("signature")
        )
        unimproved_df = stage(unimproved_df, "in-vain")
        children_df = lookup(
            entries, unimproved_df.toDF("parent"), ["parent"], "left_anti"
        )
        fallback_df = lookup(parents, unimproved_df, ["signature"], "left_semi")
        return children_df.filter("NOT is_crowded").union(
            fallback_df
        ), children_df.filter("is_crowded")

    def _meetings(self, entries: DataFrame) -> DataFrame:
        """Pair each host with every entry of its signature that could meet the threshold.

        Pairs where both sides are ``in_main`` are skipped.
        """
        hosts_df = entries.filter("is_host").select(
            "signature", "in_main", *_PARTNER_COLUMNS
        )
        host_in_main = F.explode(
            F.array_distinct(F.array(F.lit(False), ~F.col("in_main")))
        )
        probe_df = entries.select(
            "signature", host_in_main.alias("in_main"), *_PARTNER_COLUMNS
        )
        join_keys = ["signature", "in_main"]
        pairs_df = alias_join_side(hosts_df, "a", *join_keys).join(
            alias_join_side(probe_df, "b", *join_keys), join_keys
        )
        return pairs_df.filter(
            self._threshold.suffices(F.least("reach_a", "reach_b"))
        ).select(*_PAIR_COLUMNS)
