"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.relational import lookup
from markledger.storage import land

_ROUNDS_PER_ORDERING = 4


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unmatched nodes unchanged."""
    joined_df = lookup(df, labels.toDF(column, "_leader"), [column])
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame, str], DataFrame] = land
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a materialised ``(a, b)`` edge table.

    Each round labels every node with the minimum of itself and its neighbours under a random
    ordering, then contracts nodes that share a label. An ordering is reused for a few rounds, so
    that stars and cliques converge, and then reseeded, so that long chains shrink in a logarithmic
    number of rounds. Neighbours are only aggregated, never collected, so nodes can have any
    degree. Each component is identified by one of its nodes.
    """
    edges = edges.select("a", "b")
    labels_by_round = []
    while True:
        salt = len(labels_by_round) // _ROUNDS_PER_ORDERING
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        sort_keys = [
            F.struct(
                F.xxhash64(F.lit(salt), endpoint).alias("lot"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("a", "b")
        ]
        min_label = F.min(F.least(*sort_keys))["node"].alias("component")
        labels = materialize(endpoints.groupBy("node").agg(min_label), "leaders")
        labels_by_round.append(labels)
        contracted = relabel_nodes(
            relabel_nodes(edges, "a", labels), "b", labels
        ).filter("a != b")
        canonical_edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        if edges.isEmpty():
            break
    # Later rounds have fewer nodes, so propagate labels backwards from the last round.
    components = labels_by_round.pop()
    while labels_by_round:
        components = relabel_nodes(labels_by_round.pop(), "component", components)
    return components
