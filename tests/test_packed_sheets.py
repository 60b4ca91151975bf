"""Test that cell packing and biodata paging give the same rows with less shuffling (synthetic data)."""

from __future__ import annotations

from pyspark.sql import functions as F

from markledger.operators import cohorts
from markledger.sources.sheets import LandedSheets
from markledger.sources.xlsx import BLOCK_ROWS
from tests.support.builders import make_df, landed
from tests.support.compare import assert_rows


def test_unordered_packed_cells_assemble_into_rows_without_row_shuffle(spark):
    long_sheet = [["Reg No", "Note"], *([str(n), "x"] for n in range(BLOCK_ROWS + 5))]
    edge_case_sheet = [["a"], ["", None, "é\0\n" * 90]]
    sheets = landed(
        spark, {"long": long_sheet, "odd": edge_case_sheet, "bare": [["a"]]}
    )
    packed_df = LandedSheets(sheets.heads, sheets.cells.repartition(3)).packed().rows()
    columns = ("sheet_name", "row_idx", F.to_json(F.sort_array(F.map_entries("cells"))))
    assert_rows(packed_df.select(*columns), sheets.rows().select(*columns))
    plan_lines = packed_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any("Exchange" in line and "row_idx" in line for line in plan_lines)


def test_paged_demographics_match_unpaged_for_multi_page_cohort(spark, monkeypatch):
    monkeypatch.setattr(cohorts, "STUDENTS_PER_PAGE", 4)
    students_df = spark.range(60).selectExpr(
        "id % 2 cohort_id", "string(nullif(id, 4)) register_no"
    )
    biodata_df = students_df.where("cohort_id = 0 AND register_no != '6'").withColumns(
        {"gender": F.col("register_no"), "community": F.lit("BC")}
    )
    enriched_df = cohorts.with_cohort_context(
        students_df, make_df(spark, "cohorts"), biodata_df
    )
    assert_rows(
        cohorts.with_paged_demographics(enriched_df, biodata_df),
        cohorts.with_recorded_demographics(enriched_df, biodata_df),
    )
