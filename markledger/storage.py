"""Shared storage utilities: scratch space that survives executor loss, and small metadata files."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for ``path``, as Spark's own writers resolve them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def relative_path(spark: SparkSession, path: str, base_dir: str) -> str:
    """Return ``path`` relative to ``base_dir``.

    Raises:
        ValueError: if they are on different file systems.
    """
    target, base = (urlsplit(qualified_uri(spark, p)) for p in (path, base_dir))
    if target[:2] != base[:2]:
        raise ValueError(f"{path} is not in the same file system as {base_dir}")
    return unquote(posixpath.relpath(target.path, base.path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, without glob expansion."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_glob_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path that matches a glob pattern to its recursive size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = (status.getPath() for status in fs.globStatus(hadoop_path) or ())
    return {path.toString(): fs.getContentSummary(path).getLength() for path in paths}


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a configuration file."""
    return read_bytes(spark, path).decode("utf-8-sig")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


@dataclass(frozen=True)
class ManifestLog:
    """Versioned manifests for the store at ``path``. The latest one defines its current state.

    Data is written to new directories and becomes visible once a manifest references it, so
    partial writes are never read and need no cleanup. A store supports one writer at a time.
    """

    spark: SparkSession
    path: str

    def _file(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def latest(self) -> tuple[int, dict | None]:
        """Return the version count and latest manifest, using binary search to avoid a listing."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._file(version))

        low, high = 0, 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        num_versions = bisect_left(range(high), True, low, key=is_missing)
        if not num_versions:
            return 0, None
        return num_versions, json.loads(
            read_text(self.spark, self._file(num_versions - 1))
        )

    def publish(self, version: int, manifest: dict) -> None:
        """Atomically commit ``manifest`` as the given version.

        Raises:
            FileExistsError: if another writer has already committed that version.
        """
        temp_path = f"{self.path}/_manifests/.{uuid.uuid4().hex}.draft"
        write_text(self.spark, temp_path, json.dumps(manifest))
        fs, target = _resolve_hadoop_path(self.spark, self._file(version))
        source = _resolve_hadoop_path(self.spark, temp_path)[1]
        if fs.exists(target) or not fs.rename(source, target):
            raise FileExistsError(self._file(version))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For file-backed data this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size-valued session config, such as "10m", in bytes, or -1 if it is disabled."""
    value = spark.conf.get(key)
    if value.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a file-backed table is within the session's broadcast join threshold."""
    threshold = get_conf_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return estimate_size_bytes(table) <= threshold


def _scratch_root(spark: SparkSession) -> str:
    """Return this application's folder in the shared checkpoint directory, deleted on exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    root = f"{shared_dir.rstrip('/')}/markledger-{sc.applicationId}"
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch space, valid until the application ends."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def land(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in scratch space and read it back.

    Unlike a checkpoint, this allows column and partition pruning, and gives Spark the table's
    actual size when it decides whether to broadcast it.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
