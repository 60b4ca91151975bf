"""Read raw xlsx and CSV files into the schemas of the upload and export tables.

A file's cohort is parsed from a ``cohort_id=<number>`` directory in its path. Files without one
are assigned to the default cohort.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.ordering import number_rows
from markledger.sources.tables import empty_table
from markledger.storage import has_glob_match

DEFAULT_COHORT_ID = 1


def _scan(spark: SparkSession, location: str, glob_filter: str) -> DataFrame:
    """Load binary files from a file path, directory or glob, and add ``cohort_id``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob_filter
    )
    path_cohort_id = F.regexp_extract("path", r"/cohort_id=([0-9]+)/", 1).try_cast(
        "bigint"
    )
    return reader.load(location).withColumn(
        "cohort_id", F.coalesce(path_cohort_id, F.lit(DEFAULT_COHORT_ID))
    )


def _assign_file_ids(files: DataFrame, order_by: list[str], id_col: str) -> DataFrame:
    """Assign sequential ids from the file listing alone, so file contents are read only once."""
    return files.join(
        number_rows(files.select(*order_by), (), order_by, id_col), order_by, "left"
    )


def read_upload_files(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Read workbooks into the ``workbook_files`` schema, given a location for each upload kind.

    File ids are assigned in path order. Locations that do not exist are skipped.
    """
    dfs = [
        _scan(spark, location, "*.[xX][lL][sS]*").withColumn("kind", F.lit(kind))
        for kind, location in locations.items()
        if has_glob_match(spark, location)
    ]
    if not dfs:
        return empty_table(spark, "workbook_files")
    return _assign_file_ids(
        reduce(DataFrame.unionByName, dfs), ["path", "kind"], "file_id"
    ).selectExpr(
        "file_id",
        "cohort_id",
        "kind",
        "path AS file_path",
        "modificationTime AS uploaded_at",
        "content AS file_bytes",
    )


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read per-student CSV files into the ``overall_exports`` schema.

    Raises:
        FileNotFoundError: if no path matches ``location``.
    """
    if not has_glob_match(spark, location):
        raise FileNotFoundError(location)
    return _assign_file_ids(
        _scan(spark, location, "*.[cC][sS][vV]"), ["path"], "export_id"
    ).selectExpr(
        "export_id",
        "cohort_id",
        "path AS file_path",
        "modificationTime AS saved_at",
        "make_valid_utf8(CAST(content AS string)) AS csv_text",
    )
