"""Test that verdicts map to the right rows and text is never shuffled, even without broadcasts."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from markledger.llm import addresses
from markledger.llm.addresses import AddressedTable, VerdictStore
from markledger.llm.jaccard import JaccardJoin
from markledger.llm.quality import drop_low_quality
from markledger.llm.substring_dedup import remove_repeated_passages
from markledger.llm.warc.writer import write_archives
from markledger.storage import land, scratch_path
from tests.llm.support import (
    to_multiset,
    make_corpus,
    replace_words,
    physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def numbers(spark):
    columns = ("id", "'mine' AS _metadata", "0 AS block")
    df = spark.range(90_000, numPartitions=2).selectExpr(*columns)
    return land(df, "numbers")


@pytest.fixture(scope="module")
def docs(spark):
    texts = [generate_text(n % 8, 120) for n in range(12)] + [
        replace_words(generate_text(0, 120), [60]),
        "short",
    ]
    return land(make_corpus(spark, enumerate(texts)), "docs")


@pytest.fixture
def written(monkeypatch, set_conf):
    """Capture the physical plan of every Parquet write in a test, with auto-broadcast disabled."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df.select("*")._jdf.queryExecution().executedPlan())
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def iter_exchange_schemas(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    if "Exchange" in plan.nodeName():
        yield plan.schema().catalogString()
    for n in range(plan.children().size()):
        yield from iter_exchange_schemas(plan.children().apply(n))


def test_verdicts_match_rows_across_files_and_row_groups(
    numbers, monkeypatch, set_conf
):
    monkeypatch.setattr(addresses, "_ROW_GROUP_BYTES", 4096)
    set_conf({"spark.sql.shuffle.partitions": "2"})
    addressed = AddressedTable.of(numbers.filter("id % 7 > 0"))
    assert addressed.rows.inputFiles() == numbers.inputFiles()
    remaining = addressed.without(
        addressed.select("id").filter("id % 1000 > 0 AND id < 89990")
    )
    assert remaining.dtypes == numbers.dtypes and "Exchange" not in physical_plan(
        remaining
    )
    expected_ids = [*range(0, 90_000, 1000), *range(89_990, 90_000)]
    assert to_multiset(remaining, "id") == to_multiset(
        [n] for n in expected_ids if n % 7
    )


@pytest.mark.parametrize(
    "doubled",
    [lambda df: df.union(df), lambda df: df.selectExpr("explode(array(id, id)) AS id")],
    ids=["union", "explode"],
)
def test_rows_from_same_source_row_get_unique_addresses(numbers, doubled):
    assert set(
        to_multiset(
            AddressedTable.of(doubled(numbers.filter("id < 5"))).select()
        ).values()
    ) == {1}


def test_fetch_raises_when_verdict_store_is_missing(numbers):
    store = VerdictStore.post(AddressedTable.of(numbers).select().limit(0), F.lit(1))
    address = pa.array([7]), pa.array([0], pa.int32())
    assert store.fetch(*address).to_pylist() == [None]
    with pytest.raises(FileNotFoundError):
        replace(store, uri=f"{store.uri}-elsewhere").fetch(*address)


def archive(docs):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    return write_archives(pages, scratch_path(docs.sparkSession, "archives"))


def near_duplicates_dropped(docs):
    return JaccardJoin(docs).survivors()


@pytest.mark.parametrize(
    "operator",
    [archive, remove_repeated_passages, drop_low_quality, near_duplicates_dropped],
)
def test_text_columns_are_not_shuffled(docs, written, operator):
    land(operator(docs), "result")
    exchange_schemas = [
        schema for plan in written for schema in iter_exchange_schemas(plan)
    ]
    assert exchange_schemas and not re.search(
        r"\b(text|html|payload):", " ".join(exchange_schemas)
    )


def test_quality_metrics_are_computed_once(docs, written):
    land(drop_low_quality(docs), "result")
    assert sum(plan.toString().count("_measure(") for plan in written) == 1
