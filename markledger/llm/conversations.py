"""Repair the structure of conversations with minimum-cost edits.

Spark groups each conversation into ordered blocks of a few dozen rows, detects faults and applies
the edits. Only one character per row is sent to Python, where the auction solver selects the edits.

Almost every conversation fits in one block. Longer ones are never collected in full for repair:
each block becomes one layer of a coarser lattice, recursively, until a single block remains. The
shortest path through that block determines the start and goal states of the blocks one level down.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from markledger.llm.auction import Arc, AuctionSolver, Layer, compose_layers
from markledger.llm.documents import sanitize_text
from markledger.llm.staging import stage
from markledger.llm.turn_edits import (
    DELETE,
    END,
    NOBODY,
    OTHER,
    UNWANTED,
    EditCosts,
    cheapest_edits,
    pattern_bridge,
)
from markledger.llm.workers import Columns, map_partition, prepare_workers
from markledger.ordering import number_rows
from markledger.relational import lookup, with_computed_columns

BLOCK_ROWS = 32
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
# Allowed role transitions, as pairs of role initials.
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_BLOCK_KEY = ["conversation", "block"]
_LAYER_SCHEMA = "array<array<struct<target int, cost long>>>"
_EDITS_SCHEMA = "array<struct<edit string, row int, role string, cost long>>"
_ENDPOINTS_SCHEMA = "array<struct<start int, goal int>>"
_MAX_COUNT = 2**63 - 1
_REPORTS_PER_BATCH = 4096


def _make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap the row-wise ``func`` in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(apply, return_type)


def _deserialize_layers(stored: list) -> list[Layer]:
    return [[[Arc(**arc) for arc in arcs] for arcs in layer] for layer in stored]


def _solve_layer_endpoints(
    stored: list, start: int, goal: int
) -> list[tuple[int, int]]:
    states = [
        state
        for state, _ in AuctionSolver(_deserialize_layers(stored), goal).choices_from(
            start
        )
    ]
    return list(zip(states, [*states[1:], goal], strict=True))


def _with_root_endpoints(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.withColumns({"start": F.lit(NOBODY), "goal": F.lit(NOBODY)})


def _compute_block_endpoints(layers_df: DataFrame, group_size: int) -> DataFrame:
    """Compute each block's ``start`` and ``goal`` from its ``layer`` and ``last`` block index."""
    parent_cols = [
        F.expr(f"{name} div {group_size}").alias(name) for name in ("block", "last")
    ]
    sorted_layers = F.sort_array(F.collect_list(F.struct("block", "layer")))[
        "layer"
    ].alias("layers")
    groups_df = stage(
        layers_df.groupBy("conversation", *parent_cols).agg(sorted_layers), "layers"
    )
    resolved_df = _with_root_endpoints(groups_df.filter("last = 0"))
    unresolved_df = groups_df.filter("last > 0")
    if not unresolved_df.isEmpty():
        layer = _make_row_udf(
            lambda stored: compose_layers(_deserialize_layers(stored)), _LAYER_SCHEMA
        )("layers")
        endpoints = _compute_block_endpoints(
            unresolved_df.withColumn("layer", layer), group_size
        )
        resolved_df = resolved_df.unionByName(unresolved_df.join(endpoints, _BLOCK_KEY))
    endpoints = F.posexplode_outer(
        _make_row_udf(_solve_layer_endpoints, _ENDPOINTS_SCHEMA)(
            "layers", "start", "goal"
        )
    )
    children_df = resolved_df.select(*_BLOCK_KEY, endpoints.alias("part", "ends"))
    block_index = (F.col("block") * group_size + F.col("part")).alias("block")
    return stage(children_df.select("conversation", block_index, "ends.*"), "ends")


def _collect_sorted_rows() -> Column:
    """Collect a block's rows into a sorted array. ``is_repeat`` flags known duplicates."""
    return F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "is_repeat"))
    ).alias("rows")


def _role_initial(row: Column) -> Column:
    return F.left(row["role"], F.lit(1))


def _with_pattern(blocks_df: DataFrame) -> DataFrame:
    """Add ``faults``, holding each row's first fault, and the block's ``pattern`` string."""

    def detect_fault(row: Column, index: Column) -> Column:
        def has_same_content(other: Column) -> Column:
            return (other["text"] == row["text"]) & (other["role"] == row["role"])

        preceding_rows = F.slice("rows", 1, index)
        last_char = F.right(F.rtrim(row["text"], F.lit(_WHITESPACE)), F.lit(1))
        return (
            F.when(last_char == "", "blank")
            .when(
                row["is_repeat"] | F.exists(preceding_rows, has_same_content),
                "duplicate",
            )
            .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
        )

    def encode_row(row: Column, fault: Column) -> Column:
        initial = F.when(_role_initial(row).isin(*"sua"), _role_initial(row)).otherwise(
            OTHER
        )
        when_valid = F.when(fault.isNull(), initial)
        return when_valid.when(fault == "truncated", F.upper(initial)).otherwise(
            UNWANTED
        )

    end_marker = F.when(F.col("block") == F.col("last"), END)
    pattern = F.concat_ws("", F.zip_with("rows", "faults", encode_row), end_marker)
    with_faults_df = with_computed_columns(
        blocks_df, {"faults": F.transform("rows", detect_fault)}
    )
    return with_faults_df.withColumn("pattern", pattern)


def _applied(edit: Column) -> Column:
    """Return a struct of the edit and its target row, with the edit applied."""
    row = F.get("rows", edit["row"])
    return F.struct(
        edit["edit"].alias("edit"),
        edit["cost"].alias("cost"),
        F.get("faults", edit["row"]).alias("fault"),
        row["turn"].alias("turn"),
        F.coalesce(edit["role"], row["role"]).alias("role"),
        F.coalesce(row["text"], F.lit("")).alias("text"),
    )


def _summarize_blocks(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's partial ``COUNT_COLUMNS``, ``audit`` and repaired ``text``."""

    def sum_by(
        values: Column | str, func: Callable[..., Column], data_type: str = "long"
    ) -> Column:
        amounts = F.array_compact(F.transform(values, func).cast(f"array<{data_type}>"))
        return F.aggregate(amounts, F.lit(0).cast(data_type), lambda acc, x: acc + x)

    def get_previous_row(index: Column) -> Column:
        previous_row = F.get("rows", index - 1).dropFields("text", "is_repeat")
        return F.when(index == 0, F.col("previous")).otherwise(previous_row)

    def count_skipped_turns(row: Column, index: Column) -> Column:
        return F.greatest(
            row["turn"].cast("decimal(20)") - get_previous_row(index)["turn"] - 1,
            F.lit(0),
        )

    def is_illegal_transition(row: Column, index: Column) -> Column:
        return ~F.concat(
            _role_initial(get_previous_row(index)), _role_initial(row)
        ).isin(*_VALID_ROLE_PAIRS)

    def count_faults(fault_type: str) -> Column:
        return sum_by("faults", lambda fault: fault == fault_type).alias(fault_type)

    turns = F.filter("edits", lambda edit: edit["edit"] != DELETE)
    lines = F.transform(
        turns, lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    return blocks_df.select(
        "conversation.conv_id",
        "block",
        sum_by("rows", count_skipped_turns, "decimal(38)").alias("gaps"),
        *map(count_faults, FAULTS),
        sum_by("rows", is_illegal_transition).alias("illegal"),
        sum_by("edits", lambda edit: edit["cost"]).alias("cost"),
        F.array_join("edits.edit", "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("text"),
    )


def _build_single_block_reports(blocks_df: DataFrame) -> DataFrame:
    """Build the reports for conversations that fit in a single block."""
    gaps = F.least("gaps", F.lit(_MAX_COUNT)).cast("long")
    summaries_df = _summarize_blocks(blocks_df).withColumn("gaps", gaps)
    digest = F.sha2("text", 256).alias("repaired_sha256")
    return summaries_df.select("conv_id", *COUNT_COLUMNS, "audit", digest)


def _build_report(conv_id: int | None, summaries: Iterator[dict]) -> dict:
    counts = Counter()
    audit = []
    digest = hashlib.sha256()
    separator = b""
    for summary in summaries:
        counts.update({name: int(summary[name]) for name in COUNT_COLUMNS})
        audit.append(summary["audit"])
        if summary["text"]:
            digest.update(separator + summary["text"])
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **{name: min(counts[name], _MAX_COUNT) for name in COUNT_COLUMNS},
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }


def _merge_summaries(slabs: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    summaries = (
        summary for record_batch in slabs for summary in record_batch.to_pylist()
    )
    reports = (
        _build_report(*group) for group in groupby(summaries, itemgetter("conv_id"))
    )
    while batch := list(islice(reports, _REPORTS_PER_BATCH)):
        yield {name: [report[name] for report in batch] for name in batch[0]}


class ConversationRepair:
    """Repairs rows of ``conv_id``, ``turn``, ``role`` and ``text`` into valid dialogues.

    A valid dialogue is either empty, or an optional system turn followed by user/assistant pairs.
    Roles are matched by their initial. A row's fault is the first that applies: *blank* if it has
    only ASCII whitespace; *duplicate* if an earlier row has the same role and text; *truncated* if
    it does not end in ".", "!" or "?". Blank and duplicate rows are deleted. Other rows are kept,
    deleted or relabeled with the expected role, and empty turns are inserted, at minimum total
    cost. Ties go to the repair whose edit initials sort first in ASCII order.

    Rows are ordered by turn (nulls first), then role, then text. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. A repeated row counts as a
    duplicate. Texts and conversations can be any length, extra columns are ignored, and empty
    input produces empty results. ``block_rows`` does not affect the results.
    """

    def __init__(
        self,
        turns_df: DataFrame,
        costs: EditCosts = EditCosts(),
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        if block_rows < 2:
            raise ValueError("block_rows must be at least 2")
        prepare_workers(turns_df.sparkSession)
        self._costs, self._block_rows = costs, block_rows
        # Wrap the id in a struct to make the join key null-safe.
        self._rows = turns_df.select(
            F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
                "conversation"
            ),
            F.col("turn").cast("long"),
            sanitize_text("role").alias("role"),
            sanitize_text(),
        )

    def edits(self) -> DataFrame:
        """Return one row per edit, with ``conv_id``, ``order``, ``edit`` initial and ``cost``.

        ``fault`` and ``turn`` come from the input row, and are null for insertions. ``role`` and
        ``text`` hold the values after the edit, or the original values if the row is deleted.
        """
        blocks_df = self._short_blocks.unionByName(self._long_blocks)
        # Every block has an edit. A non-outer explode would recompute the edits just to check that.
        edits_df = blocks_df.select(
            *_BLOCK_KEY, F.posexplode_outer("edits").alias("step", "applied")
        )
        order = F.struct("block", "step").alias("order")
        return edits_df.select("conversation.conv_id", order, "applied.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations, with ``turn`` renumbered from 0 in each."""
        remaining_df = stage(self.edits().filter(F.col("edit") != DELETE), "turns")
        numbered_df = number_rows(
            remaining_df.withColumn("key", F.struct("conv_id")), ["key"], ["order"]
        )
        return numbered_df.select(
            "conv_id", (F.col("position") - 1).alias("turn"), "role", "text"
        )

    def report(self) -> DataFrame:
        """Report ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` for each ``conv_id``.

        ``gaps`` counts skipped turn numbers, capped at the maximum long, and ``illegal`` counts
        invalid role transitions between adjacent rows. ``audit`` concatenates the edit initials.
        The digest covers the repaired ``role:text`` lines. Since it must be computed sequentially,
        the blocks of a long conversation are streamed through a single task.
        """
        reports_df = _build_single_block_reports(self._short_blocks)
        if not self._has_long:
            return reports_df
        summaries_df = _summarize_blocks(self._long_blocks).repartition("conv_id")
        sorted_df = summaries_df.sortWithinPartitions("conv_id", "block")
        count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        schema = f"conv_id long, {count_fields}, audit string, repaired_sha256 string"
        return reports_df.unionByName(
            map_partition(sorted_df, _merge_summaries, schema)
        )

    @cached_property
    def _long_conversations(self) -> DataFrame:
        """Conversations that span multiple blocks, with the index of their ``last`` block."""
        last_block = F.expr(f"(count(*) - 1) div {self._block_rows}").alias("last")
        return stage(
            self._rows.groupBy("conversation").agg(last_block).filter("last > 0"),
            "long",
        )

    @cached_property
    def _has_long(self) -> bool:
        return not self._long_conversations.isEmpty()

    @cached_property
    def _short_blocks(self) -> DataFrame:
        rows_df = self._rows
        if self._has_long:
            rows_df = lookup(
                rows_df, self._long_conversations, ["conversation"], "left_anti"
            )
        blocks_df = (
            rows_df.withColumn("is_repeat", F.lit(False))
            .groupBy("conversation")
            .agg(_collect_sorted_rows())
        )
        single_block_cols = {
            **dict.fromkeys(("block", "last"), F.lit(0).cast("long")),
            "previous": F.lit(None).cast("struct<turn long, role string>"),
        }
        return self._edited(
            _with_root_endpoints(
                _with_pattern(blocks_df.withColumns(single_block_cols))
            )
        )

    @cached_property
    def _long_blocks(self) -> DataFrame:
        if not self._has_long:
            return self._short_blocks.limit(0)
        blocks_df = stage(_with_pattern(self._cut_into_blocks()), "blocks")
        layer = _make_row_udf(
            partial(pattern_bridge, costs=self._costs), _LAYER_SCHEMA
        )("pattern")
        endpoints_df = _compute_block_endpoints(
            blocks_df.select(*_BLOCK_KEY, "last", layer.alias("layer")),
            self._block_rows,
        )
        return self._edited(blocks_df.join(endpoints_df, _BLOCK_KEY))

    def _cut_into_blocks(self) -> DataFrame:
        """Split long conversations into blocks, each with its ``previous`` row's turn and role."""
        rows_df = lookup(
            self._rows, self._long_conversations, ["conversation"], "inner"
        )
        # Identical rows can go in any order, so salt them with the partition id to avoid skew.
        rows_df = rows_df.withColumn("origin", F.spark_partition_id())
        numbered_df = number_rows(
            rows_df, ["conversation"], ["turn", "role", "text", "origin"]
        )
        block_index = F.expr(f"(position - 1) div {self._block_rows}")
        indexed_df = numbered_df.withColumns(
            {"block": block_index, "digest": F.unhex(F.sha2("text", 256))}
        )
        indexed_df = stage(indexed_df, "placed")

        dedup_key = ["conversation", "role", "digest"]
        first_position = F.min("position").alias("first")
        occurrences_df = indexed_df.groupBy(dedup_key).agg(
            first_position, F.count("*").alias("n")
        )
        joined_df = lookup(indexed_df, occurrences_df.filter("n > 1"), dedup_key)
        is_duplicate = F.col("position") > F.coalesce("first", "position")
        blocks_df = (
            joined_df.withColumn("is_repeat", is_duplicate)
            .groupBy(*_BLOCK_KEY, "last")
            .agg(_collect_sorted_rows())
        )
        previous_rows_df = indexed_df.filter(
            F.col("position") % self._block_rows == 0
        ).select(
            "conversation",
            (F.col("block") + 1).alias("block"),
            F.struct("turn", "role").alias("previous"),
        )
        return blocks_df.join(previous_rows_df, _BLOCK_KEY, "left")

    def _edited(self, blocks_df: DataFrame) -> DataFrame:
        edits_udf = _make_row_udf(
            partial(cheapest_edits, costs=self._costs), _EDITS_SCHEMA
        )
        with_edits_df = blocks_df.withColumn(
            "edits", edits_udf("pattern", "start", "goal")
        )
        return with_edits_df.withColumn("edits", F.transform("edits", _applied))
