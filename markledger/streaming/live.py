"""Streaming queries paired with the output tables they maintain."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from markledger.sinks.merged import MergedTable


@dataclass(frozen=True)
class LiveTable:
    """A streaming table. ``read`` returns its contents; ``start`` and ``catch_up`` update it.

    Offsets and state are checkpointed under ``path``. A live table recreated on the same path
    resumes from the checkpoint without losing or duplicating rows.
    """

    path: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new input at the given trigger interval until the returned query is stopped."""
        return self._launch(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self._launch(availableNow=True).awaitTermination()
        return self.read()

    def _launch(self, **trigger_options: object) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return writer.trigger(**trigger_options).start()


def create_upsert_table(
    updates: DataFrame, path: str, keys: Sequence[str], deleted: Column | None = None
) -> LiveTable:
    """Create a table for a streaming aggregation. Each micro-batch upserts only its updated keys.

    Updates carry absolute values rather than deltas, so replaying a batch is idempotent.
    """
    table = MergedTable(
        updates.sparkSession, f"{path}/table", updates.schema.toDDL(), keys
    )
    writer = updates.writeStream.foreachBatch(
        lambda batch, _: table.upsert(batch, deleted)
    )
    return LiveTable(path, writer.outputMode("update"), table.read)


def create_append_table(df: DataFrame, path: str) -> LiveTable:
    """Create a table for an append-only stream, using Spark's exactly-once file sink."""
    table_path = f"{path}/table"
    writer = df.writeStream.format("parquet").option("path", table_path)
    reader = df.sparkSession.read.schema(df.schema)
    return LiveTable(path, writer, lambda: reader.parquet(table_path))
