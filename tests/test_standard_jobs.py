"""Jobs without reference SQL, on small hand-written registries and the small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kinroll import jobs
from kinroll.operators.audits import registry_quality_summary
from kinroll.operators.enrich import coverage_inquiry
from kinroll.sources.registry import SchemaMismatch, load_registry
from tests.registry_rows import T0, make_registry
from tests.test_report_rules import household, person, policy


def test_coverage_inquiry_nests_photos_and_coverage(spark):
    reg = make_registry(spark, insuree=[person(1, 1), person(2, 1), person(3, 1, validity_to=T0)],
                        family_policy=[policy(10, 1)],
                        coverage=[{"id": i, "person_id": 1, "policy_id": 10, "audit_user_id": 1, "validity_from": T0} for i in (5, 6)])
    rows = {r[0]: r for r in coverage_inquiry(reg).collect()}
    assert set(rows) == {1, 2}
    nested = [sum(len(v) for v in row if isinstance(v, list)) for row in (rows[1], rows[2])]
    assert nested == [2, 0]


def test_number_rule_replaces_length_and_check_digit(spark, small_dir):
    rows = jobs.custom_number_rule(spark, small_dir).collect()
    people = spark.read.parquet(f"{small_dir}/insuree.parquet").filter("validity_to IS NULL")
    assert len(rows) == people.count() and len({r.error_code for r in rows}) > 1


def test_quality_summary_adds_up_the_single_checks(spark, small_dir):
    reg = load_registry(spark, small_dir)
    summary = {(r.check_name, r.code): r.people for r in registry_quality_summary(reg, jobs.NUMBER_CONFIG).collect()}
    single = {"number": (jobs.number_validity_audit, "error_code"), "required": (jobs.required_fields_audit, "missing_field"),
              "status": (jobs.status_rules_audit, "rule_failed"), "national_id": (jobs.national_id_check, "error_code")}
    want = {}
    for check, (job, column) in single.items():
        codes = job(spark, small_dir).select(F.col(column).cast("string").alias("code")).filter("code <> '0'")
        want |= {(check, r.code): r["count"] for r in codes.groupBy("code").count().collect()}
    assert summary == want and {check for check, _ in want} == set(single)


def test_feed_counts_each_request_once(spark, small_dir):
    counted = sum(r.requests for r in jobs.change_feed_status_counts(spark, small_dir).collect())
    assert counted == spark.read.parquet(f"{small_dir}/change_request.parquet").select("request_id").distinct().count()


def test_load_reports_every_table_and_refuses_a_wrong_schema(spark, small_dir, tmp_path):
    summary = jobs.registry_load(spark, small_dir).collect()
    assert len(summary) > 5
    spark.createDataFrame([("1",)], "id string").write.parquet(str(tmp_path / "household.parquet"))
    with pytest.raises(SchemaMismatch, match="household: id: stored string"):
        load_registry(spark, str(tmp_path), verify=True).household.count()
