"""Read and write partitioned CSV or Parquet reports that span many cohorts."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StructField, StructType

from markledger.concurrency import run_concurrently
from markledger.functions.text import ColumnOrName
from markledger.parcels import spread_by_sheet
from markledger.storage import exists, has_glob_match, read_text, write_text

COHORTS_PER_FOLDER = 1_000
FILE_FORMATS = ("csv", "parquet")

# RFC 4180 quoting, preserving surrounding whitespace and carriage returns.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable on read, so cap their size.
        "maxRecordsPerFile": 1_000_000,
    },
    "parquet": {},
}
# Null is written as an empty field and the empty string as "". Spark reads both as null unless
# nullValue is set to a sentinel; U+FFFF is reserved by Unicode for such internal use.
_READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": chr(0xFFFF)},
    "parquet": {},
}

_PARTITION_COLUMN = "ids_from"
_STATUS_FILE = "_STATUS"


class WriteDistribution(Enum):
    """How a report's rows are distributed across write tasks."""

    # Range-partition on the full sort key, which spreads a large cohort over many tasks.
    BY_RANGE = auto()
    # Like BY_RANGE, but shuffles compressed chunks. For ordering by sheet, ``row_idx``, ``col_idx``.
    BY_SHEET = auto()
    # One task per partition directory, for reports with few rows per owner. Needs no sampling pass.
    BY_FOLDER = auto()
    # No shuffle, for rows that are already ordered across partitions.
    IN_PLACE = auto()


@dataclass(frozen=True)
class Report:
    """A table to publish. ``owner`` names the owner id column; ``order`` sorts each owner's rows.

    Per-owner files omit the ``owner`` column and the ``hidden`` columns.
    """

    name: str
    rows: DataFrame
    order: Sequence[ColumnOrName] = ()
    owner: str = "cohort_id"
    spread: WriteDistribution = WriteDistribution.BY_RANGE
    hidden: Sequence[str] = ()

    def shown_fields(self) -> tuple[list[StructField], str | None]:
        """Return the fields of a per-owner file and the name of the trailing map column, if any.

        The map's keys become additional headers, which may differ between owners.
        """
        *fields, last_field = self.rows.drop(self.owner, *self.hidden).schema
        if isinstance(last_field.dataType, MapType):
            return fields, last_field.name
        return [*fields, last_field], None

    def sort_keys(self) -> list[Column]:
        """Return sort expressions for ``order``, ascending with nulls last."""
        keys = [F.col(key) if isinstance(key, str) else key for key in self.order]
        return [expr for key in keys for expr in (key.isNull(), key)]


@dataclass(frozen=True)
class ReportStore:
    """Reports stored as ``<path>/<name>/ids_from=<n>/part-*``.

    Each partition covers a range of ``cohorts_per_folder`` cohort ids. This allows partition
    pruning when reading one cohort, without creating millions of small files for small cohorts.
    Set it to 1 for one partition per cohort. Reading part files in name order preserves row order.
    An empty CSV report is written as a single header-only file.
    """

    spark: SparkSession
    path: str
    cohorts_per_folder: int = COHORTS_PER_FOLDER
    file_format: str = "csv"

    def write(self, *reports: Report) -> None:
        """Overwrite the given reports, leaving everything else in the directory untouched.

        Raises:
            FileExistsError: if a report's path exists but was not written as a report.
        """
        run_concurrently(
            self.spark, [partial(self._write, report) for report in reports]
        )

    def has(self, name: str) -> bool:
        """Return whether a write of this report was ever started, even if it did not finish."""
        return exists(self.spark, self._locations(name)[1])

    def clear(self, name: str, owner: str = "cohort_id") -> None:
        """Truncate the report if it exists and its owner column is ``owner``."""
        metadata_json = self.has(name) and read_text(
            self.spark, self._locations(name)[1]
        )
        if metadata_json and (metadata := json.loads(metadata_json))["owner"] == owner:
            empty_df = self.spark.createDataFrame(
                [], StructType.fromJson(metadata["schema"])
            ).limit(0)
            self._write(
                Report(name, empty_df, owner=owner, spread=WriteDistribution.IN_PLACE)
            )

    def _locations(self, name: str) -> tuple[str, str]:
        """Return the data and metadata paths. The metadata file is empty until a write completes."""
        return f"{self.path}/{name}", f"{self.path}/_layouts/{name}.json"

    def _write(self, report: Report) -> None:
        data_path, metadata_path = self._locations(report.name)
        if exists(self.spark, data_path) and not self.has(report.name):
            raise FileExistsError(f"{data_path} exists and was not written as a report")
        metadata = {
            "schema": report.rows.schema.jsonValue(),
            "format": self.file_format,
            "owner": report.owner,
            "ids_per_folder": self.cohorts_per_folder,
        }
        write_text(self.spark, metadata_path, "")
        self._write_rows(report, data_path)
        write_text(self.spark, metadata_path, json.dumps(metadata))

    def _write_rows(self, report: Report, data_path: str) -> None:
        owner = F.col(report.owner)
        sort_cols = [owner, *report.sort_keys()]
        df = report.rows
        if report.spread is WriteDistribution.BY_SHEET:
            df = spread_by_sheet(df, [report.owner, *report.order[:-2]])
        df = df.withColumn(
            _PARTITION_COLUMN, owner - F.pmod(owner, self.cohorts_per_folder)
        )
        if report.spread is WriteDistribution.BY_RANGE:
            df = df.repartitionByRange(*sort_cols)
        elif report.spread is WriteDistribution.BY_FOLDER:
            df = df.repartition(_PARTITION_COLUMN)
        (
            df.sortWithinPartitions(_PARTITION_COLUMN, *sort_cols)
            .write.partitionBy(_PARTITION_COLUMN)
            .options(
                partitionOverwriteMode="static", **_WRITE_OPTIONS[self.file_format]
            )
            .save(data_path, self.file_format, mode="overwrite")
        )
        if self.file_format == "csv" and not has_glob_match(
            self.spark, f"{data_path}/{_PARTITION_COLUMN}=*"
        ):
            write_text(
                self.spark,
                f"{data_path}/empty.csv",
                ",".join(report.rows.columns) + "\n",
            )

    def read(self, name: str, owner_id: int | None = None) -> DataFrame:
        """Read a report with its original schema, optionally filtered to one owner.

        Raises:
            FileNotFoundError: if the report is missing or its last write did not finish.
        """
        data_path, metadata_path = self._locations(name)
        metadata_json = read_text(self.spark, metadata_path)
        if not metadata_json:
            raise FileNotFoundError(f"{data_path} was not written to the end")
        metadata = json.loads(metadata_json)
        schema = StructType.fromJson(metadata["schema"]).add(
            _PARTITION_COLUMN, LongType()
        )
        reader = self.spark.read.options(**_READ_OPTIONS[metadata["format"]])
        df = reader.load(data_path, metadata["format"], schema)
        if owner_id is not None:
            partition_value = owner_id - owner_id % metadata["ids_per_folder"]
            df = df.where(
                (F.col(_PARTITION_COLUMN) == partition_value)
                & (F.col(metadata["owner"]) == owner_id)
            )
        return df.drop(_PARTITION_COLUMN)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Mark a stage as running in the status file, then as complete or failed on exit.

        Reports are overwritten individually, so they are consistent with each other only while the
        status is complete.
        """
        self._set_status(f"{name}: running")
        try:
            yield
        except Exception:
            self._set_status(f"{name}: failed")
            raise
        self._set_status(f"{name}: complete")

    def status(self) -> str:
        """Return the name and status of the most recently started stage."""
        return read_text(self.spark, f"{self.path}/{_STATUS_FILE}")

    def _set_status(self, status: str) -> None:
        write_text(self.spark, f"{self.path}/{_STATUS_FILE}", status)
