"""Build a re-sit timetable in which no student has two exams in the same slot.

Spark aggregates all student backlogs into a conflict graph of subjects. Greedy graph colouring
then assigns each subject the first free slot, highest degree first (Welsh and Powell, 1967). Only
connected subjects must be processed sequentially. The few subjects shared by many programmes are
scheduled first; removing them splits the graph into connected components, which separate tasks
colour in parallel. Large components are processed in batches of bounded size ("waves"), using
joins to find the slots that earlier waves have made unavailable to each subject.
"""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.graphs import connected_components
from markledger.keys import STUDENT_KEY
from markledger.operators.backlog import (
    outstanding_subjects,
    count_students_per_pair,
    count_students_per_subject,
    subject_combinations,
)
from markledger.ordering import number_rows
from markledger.relational import lookup
from markledger.storage import land, checkpoint_reliably

# Maximum subjects per component in a wave, which limits its clashes to the square of this value.
WAVE_SUBJECTS = 2_048

# A subject counts as shared if its degree exceeds this multiple of the mean degree.
_SHARED_FACTOR = 2

_SLOT_SCHEMA = "subject_code string, slot int"


def _settle_wave(wave: DataFrame, clashes: DataFrame, settled: DataFrame) -> DataFrame:
    """Assign slots to one wave of subjects, avoiding clashes with the ``settled`` assignments."""

    def assign_first_fit(subjects: pd.DataFrame) -> pd.DataFrame:
        slots: dict[str, int] = {}
        for subject in subjects.sort_values("position").itertuples():
            used_slots = {
                *subject.taken,
                *(slots.get(neighbour) for neighbour in subject.rivals),
            }
            slots[subject.subject_code] = next(
                slot for slot in count(1) if slot not in used_slots
            )
        return pd.DataFrame({"subject_code": list(slots), "slot": list(slots.values())})

    neighbour_slots = settled.unionByName(
        wave.select("subject_code"), allowMissingColumns=True
    )
    relevant_clashes = lookup(
        clashes, neighbour_slots.toDF("rival", "slot"), ["rival"], "inner"
    )
    return (
        wave.join(relevant_clashes, "subject_code", "left")
        .groupBy("part", "position", "subject_code")
        .agg(
            F.collect_set("slot").alias("taken"),
            F.collect_list(F.when(F.col("slot").isNull(), F.col("rival"))).alias(
                "rivals"
            ),
        )
        # Repartition explicitly, or Spark would coalesce these small groups into a single task.
        .repartition(wave.sparkSession.sparkContext.defaultParallelism, "part")
        .groupBy("part")
        .applyInPandas(assign_first_fit, _SLOT_SCHEMA)
    )


def _build_scheduling_order(
    clashing_subjects: DataFrame, edges: DataFrame, wave_subjects: int
) -> DataFrame:
    """Add each subject's ``tier``, component in that tier (``part``), ``position`` and ``wave``."""
    (mean_degree,) = clashing_subjects.agg(F.avg("clashes")).first()
    tier = F.when(F.col("clashes") > _SHARED_FACTOR * (mean_degree or 0), 1).otherwise(
        2
    )
    tiers = clashing_subjects.select("subject_code", tier)
    for endpoint in ("a", "b"):
        edges = lookup(edges, tiers.toDF(endpoint, f"tier_{endpoint}"), [endpoint])
    components = connected_components(edges.where("tier_a = tier_b")).toDF(
        "subject_code", "part"
    )
    with_components = lookup(
        clashing_subjects, components, ["subject_code"]
    ).withColumns({"tier": tier, "part": F.coalesce("part", "subject_code")})
    ranked = number_rows(with_components, ["part"], [F.desc("clashes"), "subject_code"])
    return ranked.withColumn("wave", F.ceil(F.col("position") / wave_subjects))


def schedule_resits(
    attempts: DataFrame, wave_subjects: int = WAVE_SUBJECTS
) -> DataFrame:
    """Return each outstanding subject's ``candidates`` and ``clashes`` counts and its ``slot``.

    Slots are numbered from 1. A subject gets a later slot only if it clashes in every earlier one.
    """
    outstanding = outstanding_subjects(attempts).select(
        *STUDENT_KEY, F.explode("owed").alias("subject_code")
    )
    combinations = checkpoint_reliably(subject_combinations(outstanding))
    edges = land(
        count_students_per_pair(combinations).drop("students").toDF("a", "b"), "clashes"
    )
    clashes = edges.select(
        F.expr("stack(2, a, b, b, a)").alias("subject_code", "rival")
    )
    degrees = clashes.groupBy("subject_code").agg(F.count("*").alias("clashes"))
    candidates = count_students_per_subject(combinations).withColumnRenamed(
        "students", "candidates"
    )
    subjects = land(
        candidates.join(degrees, "subject_code", "left").fillna(0), "subjects"
    )

    queue = _build_scheduling_order(subjects.where("clashes > 0"), edges, wave_subjects)
    assignments = subjects.where("clashes = 0").select(
        "subject_code", F.lit(1).alias("slot")
    )
    (wave_keys,) = queue.agg(
        F.sort_array(F.collect_set(F.struct("tier", "wave")))
    ).first()
    for tier, wave in wave_keys:
        wave_df = queue.where((F.col("tier") == tier) & (F.col("wave") == wave))
        assignments = assignments.unionByName(
            land(_settle_wave(wave_df, clashes, assignments), "slots")
        )
    return subjects.join(assignments, "subject_code")
