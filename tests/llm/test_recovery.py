"""Results must be unaffected by repeated loss of shuffle output, as happens on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from markledger.llm import queries
from markledger.llm.conversations import ConversationRepair
from tests.llm.support import to_multiset, make_corpus, replace_words, generate_text


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all map output as each job starts. Skip the test if no stage is retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.001):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.update(new_job_ids)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    jobs = filter(None, map(status_tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None, (status_tracker.getStageInfo(n) for job in jobs for n in job.stageIds)
    )
    if not any(stage.currentAttemptId for stage in stages):
        pytest.skip("every job had read its input before the loss")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = [generate_text(n % 40, 60 + n % 40) for n in range(80)]
    texts += [replace_words(text, [0], n) for n, text in enumerate(texts[:30])] + [
        "short",
        None,
    ]
    rows = [(n, text, f"host{n % 5}.example") for n, text in enumerate(texts)]
    folder = tmp_path_factory.mktemp("tables")
    docs = make_corpus(spark, rows + rows[:5], partitions=9)
    docs.write.parquet(f"{folder}/documents.parquet")
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    pages.write.parquet(f"{folder}/pages.parquet")
    items = docs.filter("doc_id < 9").selectExpr("doc_id AS item_id", "text")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def repaired_conversations(spark, data_dir):
    columns = (
        "doc_id % 7 % 5 conv_id",
        "doc_id turn",
        "'user' role",
        "text || '.' text",
    )
    return ConversationRepair(
        queries.read_documents(spark, data_dir).selectExpr(*columns)
    ).report()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.shard_manifest,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.archive_round_trip,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.benchmark_matches,
        repaired_conversations,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    def run_query():
        return to_multiset(query(spark, data_dir).selectExpr("to_json(struct(*))"))

    baseline = run_query()
    with losing_shuffle_output(spark):
        assert run_query() == baseline
