"""Write reports as plain files with caller-defined names, one file per owner.

Each file is an independent unit of work, so even a large cohort's tables are written in parallel.
Spark formats and sorts the rows; Python only streams them to the file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.relational import lookup
from markledger.sinks import read_back, task_files
from markledger.sinks.reports import Report
from markledger.sinks.workbooks import file_name_of
from markledger.storage import checkpoint_reliably, qualified_uri

cloudpickle.register_pickle_by_value(read_back)

WORKBOOK_SUFFIXES = read_back.WORKBOOK_SUFFIXES


def _format_csv_line(values: Column) -> Column:
    """Format an RFC 4180 record. Nulls become empty fields and empty strings are quoted."""

    def escape_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return (
            F.when(value.isNull(), "")
            .when(value.rlike('\\A\\z|[",\r\n]'), quoted)
            .otherwise(value)
        )

    # Few records need quoting, so only those are escaped field by field.
    concatenated = F.concat_ws("", values)
    needs_no_quoting = concatenated.rlike('\\A[^",\r\n]*+\\z') & (
        F.array_position(values, "") == 0
    )
    fields = F.when(needs_no_quoting, values).otherwise(
        F.transform(values, escape_field)
    )
    return F.concat(F.array_join(fields, ",", ""), F.lit("\n"))


def _build_header_and_records(
    owners: DataFrame, report: Report, sort_col: str
) -> list[DataFrame]:
    fields, map_col = report.shown_fields()
    header = F.lit([field.name for field in fields])
    values = F.array(*(F.col(field.name).cast("string") for field in fields))
    if map_col:
        extra_headers = report.rows.select(
            report.owner, F.map_keys(map_col).alias("_names")
        ).distinct()
        owners = lookup(owners, extra_headers, [report.owner])
        header = F.coalesce(F.concat(header, "_names"), header)
        values = F.concat(values, F.map_values(map_col).cast("array<string>"))
    owner = F.col(report.owner)
    file_cols = (
        owner.alias("owner"),
        file_name_of(report.name, owner).alias("file_name"),
    )
    return [
        owners.select(*file_cols, header.alias("texts")),
        report.rows.select(
            *file_cols,
            values.alias("texts"),
            F.struct(*report.sort_keys()).alias(sort_col),
        ),
    ]


def write_csv_files(
    location: str, owners: DataFrame, reports: Sequence[Report]
) -> DataFrame:
    """Write one CSV file per report and owner, and return each ``owner`` and ``file_name``.

    A report's name is a path relative to ``location``, with ``{owner}`` as the id placeholder.
    Reports must only contain rows for ``owners``. An owner with no rows gets a header-only file.
    """
    sort_cols = [f"order_{i}" for i in range(len(reports))]
    dfs = (
        df
        for report, sort_col in zip(reports, sort_cols, strict=True)
        for df in _build_header_and_records(owners, report, sort_col)
    )
    lines = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .repartition("file_name")
        # Header rows have null sort keys, so they sort first.
        .sortWithinPartitions("file_name", *sort_cols)
        .select("owner", "file_name", _format_csv_line(F.col("texts")).alias("line"))
    )
    write_partition = partial(
        task_files.write_lines, folder_uri=qualified_uri(owners.sparkSession, location)
    )
    return checkpoint_reliably(
        lines.mapInArrow(write_partition, "owner bigint, file_name string")
    )


def inspect_files(location: str, files: DataFrame, summed: str) -> DataFrame:
    """Read the files listed by ``owner`` and ``file_name`` and return stats per CSV file or sheet.

    Adds ``sheet_name``, the comma-joined ``header``, the ``data_rows`` count, and the ``total`` of
    all columns whose header starts with ``summed`` (null if no column matches).
    """
    spark = files.sparkSession
    uri = qualified_uri(spark, location)
    inspect_partition = partial(
        read_back.inspect_batches, folder_uri=uri, summed=summed
    )
    file_list = files.select("owner", "file_name")
    return file_list.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    ).mapInArrow(inspect_partition, read_back.FILE_STATS_SCHEMA)
