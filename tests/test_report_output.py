"""Section marks, code lists and exports keep what the stored rows say."""

from __future__ import annotations

from kinroll.operators.joins import lookup
from kinroll.operators.summaries import code_lists
from kinroll.plans.reports import report_sections


def test_missing_values_open_a_section_last(spark):
    report = spark.createDataFrame(
        [("North", None, "W1", "V1"), ("North", "A", "W1", "V1"), ("North", "A", "W2", "V1")],
        "district_name string, officer_code string, ward_name string, village_name string")
    rows = [tuple(r)[1:3] + (r["opens_district"], r["opens_officer"], r["opens_ward"])
            for r in report_sections(report).collect()]
    assert rows == [("A", "W1", True, True, True), ("A", "W2", False, False, True), (None, "W1", False, True, True)]


def test_code_lists_rank_ties_together_and_missing_orders_last(spark):
    entries = spark.createDataFrame(
        [(1, "gender", "M", None, None, 2), (2, "gender", "F", "Female", None, 2), (3, "gender", "O", "x", None, None),
         (4, "relation", "10", "x", None, 1)],
        "id long, list string, code string, label string, alt_language string, sort_order int")
    assert {r["id"]: r["position"] for r in code_lists(entries).collect()} == {1: 1, 2: 1, 3: 3, 4: 1}


def test_lookup_reads_only_the_columns_in_use(spark, tmp_path):
    spark.createDataFrame([(1, None, "x", "y")], "id long, family_id long, name string, json_ext string") \
        .write.parquet(str(tmp_path / "people"))
    families = spark.createDataFrame([(5, "v")], "fid long, village string")
    joined = lookup(spark.read.parquet(str(tmp_path / "people")), "family_id", families, "fid").select("id", "village")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "json_ext" not in plan and "name#" not in plan
    assert [tuple(r) for r in joined.collect()] == [(1, None)]
