"""Streaming views of the results that colleges declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.registers import is_numeric_register
from markledger.keys import COHORT_KEY, STUDENT_KEY, STUDENT_SEMESTER_KEY
from markledger.operators.biodata import with_demographics
from markledger.operators.feed import filter_regular_sittings
from markledger.operators.status import ALL_CLEAR, STATUSES, with_precedence
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.merged import MergedTable
from markledger.streaming.live import (
    LiveTable,
    create_append_table,
    create_upsert_table,
)
from markledger.streaming.thinning import deduplicate_stream, keep_min_max_rows

CONFLICT_WINDOW_HOURS = 168
_WINDOW_MICROS = CONFLICT_WINDOW_HOURS * 3_600_000_000


def live_status_counts(
    declarations: DataFrame,
    biodata: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Count students per cohort, status and gender, each under their current status only.

    Status precedence only increases, so the stream records the first time a student reaches each
    level. The count at a level is the number who reached it minus the number who reached the next.

    ``biodata`` is snapshotted when the table is first created, so micro-batches do not clean it
    again and a student's gender is the same at every level. To refresh biodata, use a new path.
    """
    snapshot = MergedTable(
        biodata.sparkSession, f"{path}/biodata", biodata.schema.toDDL(), STUDENT_KEY
    )
    if snapshot.is_new():
        snapshot.upsert(biodata)
    levels = F.explode(F.sequence(F.lit(0), F.col("precedence"))).alias("level")
    student_levels = deduplicate_stream(
        with_precedence(declarations, settings)
        .where(is_numeric_register(F.col("register_no")))
        .select(*STUDENT_KEY, levels)
    )

    def count_reached(level: int) -> Column:
        return F.count_if(F.col("level") == level)

    counts = (
        with_demographics(student_levels, snapshot.read())
        .groupBy(*COHORT_KEY, "gender")
        .agg(
            *(
                (count_reached(n) - count_reached(n + 1)).alias(status)
                for n, status in enumerate(STATUSES)
            )
        )
        .unpivot([*COHORT_KEY, "gender"], STATUSES, "status", "students")
    )
    keys = [*COHORT_KEY, "status", "gender"]
    return create_upsert_table(
        counts.select(*keys, "students"), path, keys, deleted=F.col("students") == 0
    )


def _declared_passes(declarations: DataFrame, settings: Settings) -> DataFrame:
    """Return the times at which a pass was declared for each student and semester.

    Any timestamp within a week of a declaration is also within a week of the first or last
    declaration in the same weekly bucket, so those in between can be dropped before the join.
    """
    week = F.expr(f"unix_micros(received_at) div {_WINDOW_MICROS}").alias("week")
    passes = with_precedence(declarations, settings).where(
        F.col("precedence") == STATUSES.index(ALL_CLEAR)
    )
    return keep_min_max_rows(
        passes.select(*STUDENT_SEMESTER_KEY, week, "received_at"), "received_at"
    )


def live_conflicts(
    attempts: DataFrame,
    declarations: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
    max_disorder: str | None = None,
    salt_buckets: int = 4,
) -> LiveTable:
    """Alert on failed regular attempts received within a week of a declared pass for the semester.

    Each entry is reported once, however many declarations it matches. By default there is no
    watermark and state never expires, so neither out-of-order data nor a bad timestamp in another
    row can cause a missed alert.

    Args:
        max_disorder: watermark delay on ``received_at``, such as ``"2 days"``. This bounds the
            state, but rows that arrive later than the delay are dropped.
        salt_buckets: number of buckets used to salt the join key, as streaming queries get no
            adaptive skew handling. The failures of one student and semester are spread across
            the buckets, and the declarations are replicated to every bucket.
    """

    def prepare_join_side(df: DataFrame, salt: Column, alias: str) -> DataFrame:
        df = df.withColumn("lane", salt).withColumn(
            "micros", F.unix_micros("received_at")
        )
        if max_disorder:
            df = df.withWatermark("received_at", max_disorder)
        return df.alias(alias)

    alert_cols = ("entry_id", *STUDENT_SEMESTER_KEY, "subject_code", "grade")
    failures = (
        filter_regular_sittings(attempts)
        .where(~F.col("pass_flag"))
        .select(*alert_cols, "received_at")
    )
    marks = prepare_join_side(
        failures, F.pmod(F.hash("entry_id"), salt_buckets), "mark"
    )
    all_salts = F.explode(F.lit(list(range(salt_buckets))))
    passes = prepare_join_side(
        _declared_passes(declarations, settings), all_salts, "verdict"
    )
    join_conditions = [
        *(
            F.col(f"mark.{key}") == F.col(f"verdict.{key}")
            for key in (*STUDENT_SEMESTER_KEY, "lane")
        ),
        F.expr(f"abs(verdict.micros - mark.micros) <= {_WINDOW_MICROS}"),
    ]
    output_cols = [f"mark.{name}" for name in alert_cols]
    if not max_disorder:
        return create_append_table(
            marks.join(passes, join_conditions).select(*output_cols).dropDuplicates(),
            path,
        )

    # The time range condition lets Spark evict state. Interval arithmetic follows daylight saving
    # time, so the range is padded; the elapsed-time condition above enforces the exact limit.
    padded_window = f"INTERVAL {CONFLICT_WINDOW_HOURS + 2} HOURS"
    join_conditions += [
        F.expr(f"verdict.received_at >= mark.received_at - {padded_window}"),
        F.expr(f"verdict.received_at <= mark.received_at + {padded_window}"),
    ]
    return create_append_table(
        marks.join(passes, join_conditions, "left_semi").select(*output_cols), path
    )
