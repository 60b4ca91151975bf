"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

N-grams are globally ordered and partitioned into fragments. The overlap of two sets is computed
independently in each fragment and summed per pair, as in FS-Join (Rong et al., ICDE 2017).
``fragments`` computes the overlaps, and ``signatures`` generates the candidate pairs.

Two optimizations reduce the work. Texts with identical sets are collapsed into one equivalence
*class*, and classes with too many unique n-grams to meet the threshold are pruned up front. Both
share one shingling pass over the corpus, and document text is never shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.llm.addresses import ADDRESS_COLUMNS, AddressedTable, VerdictStore
from markledger.llm.fragments import Fragments, JaccardThreshold, alias_join_side
from markledger.llm.shingles import build_node_shingle_sets, compute_set_stats
from markledger.llm.signatures import PairSearch
from markledger.llm.staging import stage
from markledger.relational import lookup

# A set is pruned once it has more unique n-grams than the threshold allows to differ. Sampling
# this multiple of that limit prunes all sets except those whose n-grams are mostly shared.
_EXAMINED_ALLOWANCES = 2.5


class JaccardJoin:
    """Links documents whose n-gram sets have a Jaccard similarity of at least ``percent``.

    Text is tokenized on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words is a single n-gram. A null or blank text has an empty set and is never linked,
    even to another empty set. Rows are identified by their position in the input, so ids may be
    duplicated or null; a group's id is null only if all its members' ids are null. Duplicate rows
    are linked to each other, and the threshold is inclusive. Long texts are not truncated, extra
    columns are ignored, and empty input produces empty results.
    """

    def __init__(self, docs: DataFrame, width: int = 5, percent: int = 80) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")
        self._docs = AddressedTable.of(docs)
        self._width = width
        self._threshold = JaccardThreshold(percent)

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

        The component id is the smallest document id in the connected component. Pairs already
        known to be connected are not compared, so any number of near-duplicates of one text, or
        documents generated from one template, are processed in roughly linear time.
        """
        return self._grouped_rows().select(
            "row.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("leader.doc_id").alias("component_id"),
            "component_size",
        )

    def survivors(self) -> DataFrame:
        """Return the row with the smallest id in each component, with all its columns."""
        duplicates = self._grouped_rows().filter("row != leader")
        return self._docs.without(duplicates.select("row.*"))

    def links(self) -> DataFrame:
        """Return all linked class pairs: ``class_a``, ``class_b``, ``overlap`` and ``jaccard``.

        Unlike ``groups``, this grows quadratically with the number of near-duplicates of a text.
        """
        class_ids = self._classes.select(
            "node", F.col("first_row.doc_id").alias("class")
        )
        class_links = lookup(
            lookup(self._all_links, alias_join_side(class_ids, "a"), ["a"]),
            alias_join_side(class_ids, "b"),
            ["b"],
        )
        union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
        jaccard = (F.col("overlap") / union_size).alias("jaccard")
        return class_links.select("class_a", "class_b", "overlap", jaccard)

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` in ``links`` and ``n_links`` to other rows."""
        edges = self._all_links.select("a", "b")
        neighbors = edges.union(edges.select("b", "a")).toDF("node", "b")
        neighbor_sizes = lookup(
            neighbors, alias_join_side(self._classes.select("node", "rows"), "b"), ["b"]
        )
        link_counts = neighbor_sizes.groupBy("node").agg(
            F.sum("rows_b").alias("linked")
        )
        classes = lookup(self._classes.drop("size", "owner"), link_counts, ["node"])
        return lookup(self._rows, classes, ["digest"]).select(
            "row.doc_id",
            F.coalesce("first_row", "row")["doc_id"].alias("class_id"),
            F.zeroifnull(F.col("rows") - 1 + F.zeroifnull("linked")).alias("n_links"),
        )

    @cached_property
    def _measures(self) -> DataFrame:
        sample_fraction = min(
            1.0, _EXAMINED_ALLOWANCES * max(100 - self._threshold.percent, 1) / 100
        )
        set_stats = compute_set_stats(self._docs, self._width, sample_fraction)
        return stage(
            set_stats.withColumn("serial", F.monotonically_increasing_id()), "sets"
        )

    @property
    def _rows(self) -> DataFrame:
        return self._measures.filter("summary IS NOT NULL").select(
            "summary.*", "owner", "serial"
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """One ``node`` per distinct, non-empty n-gram set."""
        set_groups = self._rows.filter("size > 0").groupBy("digest", "owner", "size")
        classes = set_groups.agg(
            F.min("serial").alias("node"),
            F.min("row").alias("first_row"),
            F.count("*").alias("rows"),
            F.max("claimed").alias("claimed"),
        )
        return stage(classes, "classes")

    @cached_property
    def _fragments(self) -> Fragments:
        """Fragments of the classes that may share enough n-grams to meet the threshold."""
        shared_counts = self._measures.filter("summary IS NULL").select("owner", "lost")
        is_candidate = self._threshold.covers(
            F.col("size") - F.col("claimed") + F.zeroifnull("lost")
        )
        candidates = self._classes.join(shared_counts, "owner", "left").filter(
            is_candidate
        )
        address_cols = (f"first_row.{name}" for name in ADDRESS_COLUMNS)
        node_store = VerdictStore.post(
            candidates.select(*address_cols, "node"), F.col("node")
        )
        shingle_sets = stage(
            build_node_shingle_sets(self._docs, node_store, self._width), "shingles"
        )
        return Fragments.of(shingle_sets, self._threshold)

    @cached_property
    def _all_links(self) -> DataFrame:
        return PairSearch(self._fragments).all_links()

    @cached_property
    def _components(self) -> DataFrame:
        """The candidate classes, each with its connected ``component``."""
        components = PairSearch(self._fragments).components()
        return stage(self._classes.join(components, "node"), "components")

    def _grouped_rows(self) -> DataFrame:
        """Return each ``row`` with its ``leader``, the first row of its connected component."""
        component_stats = self._components.groupBy("component").agg(
            F.min("first_row").alias("leader"), F.sum("rows").alias("component_size")
        )
        class_components = lookup(
            self._components.select("digest", "component"),
            component_stats,
            ["component"],
        )
        duplicate_classes = self._classes.filter("rows > 1").select(
            "digest", "first_row", "rows"
        )
        grouped = lookup(
            self._rows,
            class_components.join(duplicate_classes, "digest", "full"),
            ["digest"],
        )
        return grouped.select(
            "row",
            "size",
            F.coalesce("leader", "first_row", "row").alias("leader"),
            F.coalesce("component_size", "rows", F.lit(1)).alias("component_size"),
        )
