"""A merge-on-read Parquet table whose upsert cost scales with the batch size, not the table size.

Rows are hashed into *buckets* on a subset of the key columns. Each write appends a *segment* to the
buckets it touches, holding new rows and tombstones for the keys it supersedes. A segment becomes
visible only once a manifest lists it, so partial writes are never read and retries are idempotent.
Reads join against the tombstones, which needs no shuffle while there are few of them.

Existing rows for a batch's keys are found in three steps, none of which shuffles them. Bucket
pruning lists only the batch's buckets. Files are sorted by key, so Parquet skips pages outside the
batch's key bounds. A Bloom filter on the full key then prunes the rows that are still decoded.
A batch that is not much smaller than its buckets uses bucket pruning only, because shuffling those
buckets is cheaper than building the filters.

When a bucket has too many segments, the newer ones are compacted. An older segment is included only
once the later ones total half its size, so each row is rewritten a logarithmic number of times.
Directories missing from the latest manifest are never read again and must be cleaned up externally.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markledger.pruning import build_pushdown_filter, split_by_bloom_filter
from markledger.relational import keep_last_per_key, lookup
from markledger.storage import ManifestLog, land, get_glob_sizes

_VERSION = "_version"
_BUCKET = "area"
_PART = "part"
_ROWS = "rows"
_RETIRED = "retired"

# Shuffle partitions per bucket for a new table, and also the minimum bucket count.
_BUCKET_SCALE = 16
# Skip row pruning at or below this many stored bytes per incoming key (about ten narrow rows).
_UNPRUNED_BYTES_PER_KEY = 128


class _Segment(NamedTuple):
    """The output of one write to one bucket: its directory and the size of each part in bytes."""

    folder: str
    sizes: dict[str, int]

    @property
    def size(self) -> int:
        return sum(self.sizes.values())


_SegmentsByBucket = dict[int, list[_Segment]]
# Filters stored rows or tombstones by key. Some non-matching rows may remain.
_PruneFn = Callable[[DataFrame], DataFrame]


def _no_pruning(rows: DataFrame) -> DataFrame:
    return rows


class _TableState(NamedTuple):
    """The next version, the fixed bucket count, and each bucket's live segments, oldest first."""

    version: int
    areas: int
    layers: _SegmentsByBucket


def _find_compaction_start(segments: Sequence[_Segment]) -> int:
    """Return the index of the oldest segment at most twice the total size of all later ones."""
    sizes = [segment.size for segment in segments]
    candidates = (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :]))
    return next(candidates, len(sizes) - 2)


@dataclass(frozen=True)
class MergedTable:
    """A persistent table that supports upserts by key. Key comparison is null-safe.

    ``locality`` lists the key columns used for bucketing and defaults to the first key. Choose
    columns with low cardinality within a small batch. Rows in each file are sorted by ``keys``.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    locality: Sequence[str] = ()
    max_layers: int = 16

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self._state().version == 0

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._standing(self._state().layers).drop(_VERSION)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``, avoiding a full table scan."""
        keys = self._keys_of(rows)
        candidates = self._standing(*self._reach(keys)).drop(_VERSION)
        return lookup(
            candidates, keys.distinct(), self.keys, "left_semi", null_safe=True
        )

    def upsert(self, rows: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``deleted`` are deletes."""
        self._commit(
            rows,
            keeps=F.lit(True) if deleted is None else ~deleted,
            retires=F.lit(True),
        )

    def replace(self, groups: DataFrame, rows: DataFrame) -> None:
        """Overwrite the keys in ``groups`` with ``rows``, which may have any number per key."""
        tombstones = groups.select(*self.keys, F.lit(True).alias("_marker"))
        is_data_row = F.col("_marker").isNull()
        changes = rows.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, keeps=is_data_row, retires=~is_data_row)

    def merge(self, rows: DataFrame, precedence: Sequence[str]) -> None:
        """Insert new keys and update existing ones, writing only the ``superseding`` rows."""
        self._commit(
            self._winners(rows, precedence), F.lit(True), retires=F.col("_is_update")
        )

    def superseding(self, rows: DataFrame, precedence: Sequence[str]) -> DataFrame:
        """Return the latest row per key by ``precedence``, if newer than any stored row for it."""
        return self._winners(rows, precedence).select(*rows.columns)

    def _winners(self, rows: DataFrame, precedence: Sequence[str]) -> DataFrame:
        existing = self._rivals(rows).select(*rows.columns, _VERSION)
        candidates = existing.unionByName(rows, allowMissingColumns=True)
        is_update = (F.count(_VERSION) > 0).alias("_is_update")
        # Incoming rows have a null version, so ties resolve in favor of the stored row.
        latest = keep_last_per_key(
            candidates, self.keys, [*precedence, _VERSION], is_update
        )
        return latest.where(F.col(_VERSION).isNull())

    def _rivals(self, rows: DataFrame) -> DataFrame:
        """Return stored rows, including tombstoned ones, that may share a key with ``rows``."""
        if self.is_new():
            return self._scan({}, _ROWS)
        segments_by_bucket, prune = self._reach(self._keys_of(rows))
        return prune(self._scan(segments_by_bucket, _ROWS))

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        schema = self._stored_schema()
        return rows.to(StructType([schema[name] for name in self.keys]))

    def _reach(self, keys: DataFrame) -> tuple[_SegmentsByBucket, _PruneFn]:
        """Return the segments that may contain ``keys`` and a function to prune their other rows."""
        state = self._state()
        approx_key_count = F.approx_count_distinct(F.xxhash64(*self.keys), rsd=0.2)
        num_keys, buckets = keys.agg(
            approx_key_count, F.collect_set(self._area(state))
        ).first()
        segments_by_bucket = {
            bucket: state.layers.get(bucket, []) for bucket in buckets
        }
        stored_bytes = sum(
            seg.size for segments in segments_by_bucket.values() for seg in segments
        )
        if stored_bytes <= num_keys * _UNPRUNED_BYTES_PER_KEY:
            return segments_by_bucket, _no_pruning
        lookup_keys = land(keys, "keys")
        bounds = build_pushdown_filter(
            lookup_keys, clustered=[self.keys[0], *self.locality]
        )
        return (
            segments_by_bucket,
            lambda df: split_by_bloom_filter(df.where(bounds), lookup_keys, self.keys)[
                0
            ],
        )

    def _area(self, state: _TableState) -> Column:
        return F.pmod(F.xxhash64(*(self.locality or self.keys[:1])), state.areas)

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {_VERSION} bigint").toNullable()

    def _state(self) -> _TableState:
        version, manifest = ManifestLog(self.spark, self.path).latest()
        if manifest is None:
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            return _TableState(
                0, max(_BUCKET_SCALE, shuffle_partitions // _BUCKET_SCALE), {}
            )
        entries = manifest["layers"].items()
        segments_by_bucket = {
            int(bucket): [_Segment(*seg) for seg in segments]
            for bucket, segments in entries
        }
        return _TableState(version, manifest["areas"], segments_by_bucket)

    def _publish(
        self,
        state: _TableState,
        retained: _SegmentsByBucket,
        written: dict[int, _Segment],
    ) -> _TableState:
        live_segments = retained | {
            bucket: [*retained.get(bucket, ()), seg] for bucket, seg in written.items()
        }
        manifest = {"areas": state.areas, "layers": live_segments}
        ManifestLog(self.spark, self.path).publish(state.version, manifest)
        return _TableState(state.version + 1, state.areas, live_segments)

    def _scan(self, segments_by_bucket: _SegmentsByBucket, part: str) -> DataFrame:
        paths = (
            f"{self.path}/{segment.folder}/{_BUCKET}={bucket}/{_PART}={part}"
            for bucket, segments in segments_by_bucket.items()
            for segment in segments
            if part in segment.sizes
        )
        return self.spark.read.schema(self._stored_schema()).parquet(*paths)

    def _retirements(
        self, segments_by_bucket: _SegmentsByBucket, prune: _PruneFn = _no_pruning
    ) -> DataFrame:
        """Return the latest tombstone version per key. Rows with a lower version are obsolete."""
        tombstones = prune(self._scan(segments_by_bucket, _RETIRED))
        return tombstones.groupBy(*self.keys).agg(F.max(_VERSION).alias(_VERSION))

    def _standing(
        self, segments_by_bucket: _SegmentsByBucket, prune: _PruneFn = _no_pruning
    ) -> DataFrame:
        """Return the live rows of the given segments after applying their tombstones."""
        rows = prune(self._scan(segments_by_bucket, _ROWS))
        delta_segments = {
            bucket: segments[1:] for bucket, segments in segments_by_bucket.items()
        }
        if not any(delta_segments.values()):
            return rows
        tombstones = self._retirements(delta_segments, prune).withColumnRenamed(
            _VERSION, "_since"
        )
        rows = lookup(rows, tombstones, self.keys, null_safe=True)
        return rows.where(F.col(_VERSION) >= F.coalesce("_since", _VERSION)).drop(
            "_since"
        )

    def _commit(self, changes: DataFrame, keeps: Column, retires: Column) -> None:
        """Write rows for changes matching ``keeps``, and tombstones for those matching ``retires``."""
        state = self._state()
        parts = F.array(
            F.when(keeps, _ROWS), F.when(retires & F.lit(state.version > 0), _RETIRED)
        )
        tagged_changes = changes.withColumn(_PART, F.explode(parts)).dropna(
            subset=[_PART]
        )
        # Only a tombstone's key is ever read, so null out its values to avoid storing them twice.
        value_cols = (
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.keys
        )
        is_data_row = F.col(_PART) == _ROWS
        output_cols = {
            name: F.when(is_data_row, F.col(name))
            for name in value_cols
            if name in changes.columns
        }
        output_cols[_VERSION] = F.lit(state.version)
        written = self._write(tagged_changes.withColumns(output_cols), state)
        self._compact(self._publish(state, state.layers, written))

    def _compact(self, state: _TableState) -> None:
        """Compact the newer segments of buckets over ``max_layers``, preserving row versions."""
        over_limit = {
            bucket: segments
            for bucket, segments in state.layers.items()
            if len(segments) > self.max_layers
        }
        if not over_limit:
            return
        retained = {
            bucket: segments[: _find_compaction_start(segments)]
            for bucket, segments in over_limit.items()
        }
        to_compact = {
            bucket: segments[len(retained[bucket]) :]
            for bucket, segments in over_limit.items()
        }
        rows = self._standing(to_compact).withColumn(_PART, F.lit(_ROWS))
        tombstone_segments = {
            bucket: segments
            for bucket, segments in to_compact.items()
            if retained[bucket]
        }
        tombstones = self._retirements(tombstone_segments).withColumn(
            _PART, F.lit(_RETIRED)
        )
        written = self._write(
            rows.unionByName(tombstones, allowMissingColumns=True), state
        )
        self._publish(state, state.layers | retained, written)

    def _write(self, rows: DataFrame, state: _TableState) -> dict[int, _Segment]:
        """Write ``rows`` to a new directory and return the new segment for each bucket."""
        folder = f"{state.version:010d}-{uuid.uuid4().hex}"
        # If Spark could infer that a partition column is constant, it would drop the sort by key.
        partition_cols = F.inline(
            F.array(F.struct(self._area(state).alias(_BUCKET), _PART))
        )
        (
            rows.to(self._stored_schema().add(_PART, "string"))
            .select(*self._stored_schema().names, partition_cols)
            .hint("rebalance", _BUCKET)
            .sortWithinPartitions(_BUCKET, _PART, *self.keys)
            .write.partitionBy(_BUCKET, _PART)
            .parquet(f"{self.path}/{folder}")
        )
        new_segments: dict[int, _Segment] = {}
        part_sizes = get_glob_sizes(
            self.spark, f"{self.path}/{folder}/{_BUCKET}=*/{_PART}=*"
        )
        for path, size in part_sizes.items():
            bucket, part = re.search(rf"{_BUCKET}=(\d+)/{_PART}=(\w+)$", path).groups()
            new_segments.setdefault(int(bucket), _Segment(folder, {})).sizes[
                part
            ] = size
        return new_segments
