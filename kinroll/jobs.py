"""Ready-to-run jobs: each takes a session and the folder holding the registry
tables, applies the standard parameters of that job and returns a lazy
DataFrame.  The operators behind them take any parameters.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.config import NumberRules, RegistryConfig
from kinroll.operators import (
    audits, duplicates, eligibility, enrich, filters, history, hooks, locations, membership, products, scope, search,
    summaries, versions)
from kinroll.operators.versions import current
from kinroll.plans import reports
from kinroll.session import cut_lineage
from kinroll.sources import schemas
from kinroll.sources.registry import load_registry

# Standard parameters of the scheduled jobs.
AS_OF = dt.date(2025, 1, 1)
NUMBER_CONFIG = RegistryConfig(numbers=NumberRules(length=9, modulus=7))
SEARCH_DISTRICTS = (101, 102, 103)
SCOPE_DISTRICTS = (101, 117, 130)


def _reg(spark: SparkSession, path: str):
    return load_registry(spark, path)


# --- locations and versions -------------------------------------------------

def location_paths(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return locations.location_paths(reg.area, reg.small("area")).drop(
        "ward_uuid", "district_uuid", "region_uuid")


def location_subtree(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return locations.location_subtree(reg.area, 102, reg.small("area"))


def rows_valid_at(spark: SparkSession, path: str) -> DataFrame:
    return versions.rows_valid_at(_reg(spark, path).insuree, dt.datetime(2022, 6, 30, 12, 0))


def version_overlaps(spark: SparkSession, path: str) -> DataFrame:
    return versions.version_overlaps(_reg(spark, path).insuree)


def history_timeline(spark: SparkSession, path: str) -> DataFrame:
    return versions.version_timeline(_reg(spark, path).insuree)


def household_timeline(spark: SparkSession, path: str) -> DataFrame:
    return versions.version_timeline(_reg(spark, path).household)


# --- scope and filters ------------------------------------------------------

def scope_persons(spark: SparkSession, path: str) -> DataFrame:
    return scope.scope_persons(_reg(spark, path), SCOPE_DISTRICTS).select("id")


def scope_families(spark: SparkSession, path: str) -> DataFrame:
    return scope.scope_families(_reg(spark, path), SCOPE_DISTRICTS).select("id")


def scope_coverage(spark: SparkSession, path: str) -> DataFrame:
    return scope.scope_coverage(_reg(spark, path), SCOPE_DISTRICTS).select("id", "person_id")


def persons_in_location(spark: SparkSession, path: str) -> DataFrame:
    return scope.persons_in_location(_reg(spark, path), 1001, 2).select(
        "id", F.col("place_village_id").alias("village_id"))


def families_in_location(spark: SparkSession, path: str) -> DataFrame:
    return scope.families_in_location(_reg(spark, path), 1, 0).select("id", "location_id")


def hide_placeholder_persons(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return filters.hide_placeholder_persons(reg.insuree, ["999999999"]).select("id", "chf_id")


def hide_placeholder_families(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return filters.hide_placeholder_families(current(reg.household), reg.insuree, ["999999999"]).select("id")


def text_filter_persons(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return filters.filter_text(current(reg.insuree), "other_names", "icontains", "sha").select(
        "id", "other_names")


def filter_dates(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return filters.filter_dates(reg.coverage, "effective_date", "<", dt.date(2020, 1, 1)).select(
        "id", "effective_date")


def filter_attributes(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return filters.filter_attributes(current(reg.insuree), equals={"gender": "F", "marital": "M"},
                                     is_null={"email": True, "photo_id": False}).select(
        "id", "gender", "marital")


def poverty_filter(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return filters.filter_poverty(current(reg.household), False).select("id", "poverty")


def lookup_numbers(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return filters.lookup_numbers(reg.insuree, reg.submitted_photo, 9).select("id", "chf_id")


# --- searches ---------------------------------------------------------------

def _main_person_search(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return search.search_persons(reg, where=filters.text_predicate("last_name", "istartswith", "ka"),
                                 location_id=101, level=1, districts=SEARCH_DISTRICTS)


def search_persons(spark: SparkSession, path: str) -> DataFrame:
    return _main_person_search(spark, path).select("id", "uuid", "chf_id", "last_name", "other_names",
                                                   "dob", "family_id")


def search_total_count(spark: SparkSession, path: str) -> DataFrame:
    return search.total_count(_main_person_search(spark, path))


def search_families(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return search.search_families(
        reg, poor=True, location_id=1, level=0,
        head_where=F.col("gender") == "F",
        member_where=(F.col("dob") < F.lit(dt.date(1960, 1, 1))) & (F.col("status") == "AC"),
    ).select("id", "uuid", "head_person_id", "location_id", "poverty")


def search_coverage(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return search.search_coverage(
        reg, where=filters.date_predicate("expiry_date", ">=", dt.date(2024, 1, 1)),
        location_id=105, level=1).select("id", "person_id", "policy_id", "expiry_date")


def families_by_head(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return search.families_by_head(
        reg, (F.col("gender") == "F") & (F.col("dob") < F.lit(dt.date(1970, 1, 1)))).select(
        "id", "head_person_id")


def families_by_member(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return search.families_by_member(
        reg, (F.col("gender") == "M") & (F.col("dob") < F.lit(dt.date(1960, 1, 1)))).select("id")


def families_by_officer(spark: SparkSession, path: str) -> DataFrame:
    return search.families_by_officer(_reg(spark, path), 1).select("id")


def family_members(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return search.family_members(reg, reg.household)


def ordered_page(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    page = search.page_results(current(reg.insuree), [("last_name", True), ("dob", False), ("id", True)],
                               first=50, offset=100)
    return page.select("position", "id", "last_name", "dob", "has_next", "has_previous")


def changed_by(spark: SparkSession, path: str) -> DataFrame:
    return search.changed_by(_reg(spark, path))


def extra_filter_hooks(spark: SparkSession, path: str) -> DataFrame:
    """The three searches with the offline and audit-user hooks registered and
    the argument ``{"offline": False}``: the audit-user hook declines, the
    offline hook keeps online rows (NULL counts as online).  One row per hit,
    tagged with the search that found it."""
    reg = _reg(spark, path)
    registered = (hooks.offline_hook, hooks.audit_user_hook)
    argument = {"offline": False}
    persons = search.search_persons(reg, hooks=registered, hook_argument=argument)
    households = search.search_families(reg, hooks=registered, hook_argument=argument)
    coverage = search.search_coverage(reg, hooks=registered, hook_argument=argument)
    return (persons.select(F.lit("persons").alias("search"), "id")
            .unionByName(households.select(F.lit("families").alias("search"), "id"))
            .unionByName(coverage.select(F.lit("coverage").alias("search"), "id")))


# --- enrichment -------------------------------------------------------------

def person_profiles(spark: SparkSession, path: str) -> DataFrame:
    return enrich.person_profiles(_reg(spark, path))


def family_profiles(spark: SparkSession, path: str) -> DataFrame:
    return enrich.family_profiles(_reg(spark, path))


def head_flag_check(spark: SparkSession, path: str) -> DataFrame:
    return enrich.head_flag_check(_reg(spark, path))


def display_labels(spark: SparkSession, path: str) -> DataFrame:
    return enrich.display_labels(_reg(spark, path))


def coverage_inquiry(spark: SparkSession, path: str) -> DataFrame:
    return enrich.coverage_inquiry(_reg(spark, path))


def pending_change_ids(spark: SparkSession, path: str) -> DataFrame:
    return enrich.pending_change_ids(_reg(spark, path))


# --- audits -----------------------------------------------------------------

def number_validity_audit(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_numbers(_reg(spark, path), NUMBER_CONFIG)


def number_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return audits.number_conflicts(_reg(spark, path))


def modulus_check(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_modulus(_reg(spark, path), 7)


def mod10_check(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_mod10(_reg(spark, path))


def national_id_check(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_national_ids(_reg(spark, path), "resident")


def required_fields_audit(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_required_fields(_reg(spark, path))


def status_rules_audit(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_status_rules(_reg(spark, path))


def nine_digit_rule(number):
    """Example caller rule: nine ASCII digits, not starting with 0; code 5 otherwise."""
    ok = F.coalesce(number.rlike(r"\A[1-9][0-9]{8}\z"), F.lit(False))
    return F.when(ok, F.lit(0)).otherwise(F.lit(5))


def custom_number_rule(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_with_rule(_reg(spark, path), nine_digit_rule)


def field_limits_audit(spark: SparkSession, path: str) -> DataFrame:
    return audits.field_limits_audit(_reg(spark, path))


def registry_quality_summary(spark: SparkSession, path: str) -> DataFrame:
    return audits.registry_quality_summary(_reg(spark, path), NUMBER_CONFIG)


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return audits.orphan_references(_reg(spark, path))


def duplicate_coverage(spark: SparkSession, path: str) -> DataFrame:
    return audits.duplicate_coverage(_reg(spark, path))


# --- summaries --------------------------------------------------------------

def capacity_warnings(spark: SparkSession, path: str) -> DataFrame:
    return summaries.capacity_warnings(_reg(spark, path))


def latest_policies(spark: SparkSession, path: str) -> DataFrame:
    return summaries.latest_policies(_reg(spark, path))


def latest_submissions(spark: SparkSession, path: str) -> DataFrame:
    return summaries.latest_submissions(_reg(spark, path), dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def unenrolled_submissions(spark: SparkSession, path: str) -> DataFrame:
    return summaries.unenrolled_submissions(_reg(spark, path))


def duplicate_submissions(spark: SparkSession, path: str) -> DataFrame:
    return summaries.duplicate_submissions(_reg(spark, path))


def household_coverage_summary(spark: SparkSession, path: str) -> DataFrame:
    return summaries.household_coverage_summary(_reg(spark, path))


def coverage_gaps(spark: SparkSession, path: str) -> DataFrame:
    return summaries.coverage_gaps(_reg(spark, path))


def officer_workload(spark: SparkSession, path: str) -> DataFrame:
    return summaries.officer_workload(_reg(spark, path))


def household_size_by_product(spark: SparkSession, path: str) -> DataFrame:
    return summaries.household_size_by_product(_reg(spark, path))


def coverage_expiring_by_product(spark: SparkSession, path: str) -> DataFrame:
    return summaries.coverage_expiring_by_product(_reg(spark, path), AS_OF)


def enrollment_by_district_month(spark: SparkSession, path: str) -> DataFrame:
    return summaries.enrollment_by_district_month(_reg(spark, path))


def policy_status_labels(spark: SparkSession, path: str) -> DataFrame:
    return summaries.policy_status_labels(_reg(spark, path))


def officer_status(spark: SparkSession, path: str) -> DataFrame:
    return summaries.officer_status(_reg(spark, path), AS_OF)


def list_officers(spark: SparkSession, path: str) -> DataFrame:
    return summaries.list_officers(_reg(spark, path))


def officers_in_area(spark: SparkSession, path: str) -> DataFrame:
    return summaries.officers_in_location(_reg(spark, path), 1)


def status_reasons(spark: SparkSession, path: str) -> DataFrame:
    return summaries.status_reasons(_reg(spark, path), filters.text_predicate("label", "icontains", "death"))


def code_list(spark: SparkSession, path: str) -> DataFrame:
    return summaries.code_lists(
        spark.read.schema(schemas.CODE_ENTRY).parquet(f"{path.rstrip('/')}/code_entry.parquet"))


def covered_days_by_product(spark: SparkSession, path: str) -> DataFrame:
    return products.covered_days_by_product(_reg(spark, path), dt.date(2016, 1, 1), dt.date(2024, 12, 31))


def renewal_rate_by_product(spark: SparkSession, path: str) -> DataFrame:
    return products.renewal_rate_by_product(_reg(spark, path), AS_OF)


def duplicate_people(spark: SparkSession, path: str) -> DataFrame:
    return duplicates.duplicate_people(_reg(spark, path))


def eligibility_check(spark: SparkSession, path: str) -> DataFrame:
    """Each submitted photo stands for a visit on its day."""
    reg = _reg(spark, path)
    return eligibility.eligibility_check(reg, reg.submitted_photo.withColumnRenamed("photo_date", "visit_date"))


def membership_trend(spark: SparkSession, path: str) -> DataFrame:
    return membership.membership_trend(_reg(spark, path), dt.date(2016, 1, 1), dt.date(2024, 12, 31))


def research_extract(spark: SparkSession, path: str) -> DataFrame:
    """Every run draws its own secret, so no two extracts can be linked."""
    return membership.research_extract(_reg(spark, path), dt.date(2024, 12, 31), secrets.token_bytes(32))


def families_by_village(spark: SparkSession, path: str) -> DataFrame:
    village = (filters.text_predicate("name", "icontains", "ka")
               & filters.text_predicate("code", "istartswith", "V00"))
    return search.families_by_location(_reg(spark, path), village).select("id", "location_id", "location_name")


def clean_legacy_extract(spark: SparkSession, path: str) -> DataFrame:
    return summaries.clean_legacy_extract(_reg(spark, path).insuree).select(
        "id", "current_village_id", "status")


def person_age(spark: SparkSession, path: str) -> DataFrame:
    return summaries.person_age(_reg(spark, path), AS_OF)


def extension_fields(spark: SparkSession, path: str) -> DataFrame:
    return summaries.extension_fields(_reg(spark, path), [("program", "text"), ("score", "integer")])


# --- reports ----------------------------------------------------------------

def missing_photos_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.missing_photos(_reg(spark, path), AS_OF, officer_id=0, location_id=0)


def missing_photo_counts_by_district(spark: SparkSession, path: str) -> DataFrame:
    return reports.missing_photo_counts_by_district(missing_photos_report(spark, path))


def report_sections(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_sections(cut_lineage(missing_photos_report(spark, path)))


def enrolled_families_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.enrolled_families(_reg(spark, path), dt.date(2019, 1, 1), dt.date(2021, 12, 31), 10001)


def family_overview_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.family_overview(_reg(spark, path), dt.date(2023, 11, 1), dt.date(2023, 12, 31))


def pending_enrollment_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.pending_enrollment(_reg(spark, path), AS_OF, dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def photos_due_at_renewal(spark: SparkSession, path: str) -> DataFrame:
    return reports.photos_due(_reg(spark, path), AS_OF)


# --- changes ----------------------------------------------------------------
# Change jobs write the rewritten tables, outcomes and rejects to a fresh
# folder below the cluster's checkpoint root and return the outcome read back
# from there, so the returned rows are exactly the recorded ones.

def _written(spark: SparkSession, name: str, result) -> DataFrame:
    from kinroll.session import new_work_dir
    root = new_work_dir(spark, name)
    result.write(root)
    return spark.read.parquet(f"{root}/outcome")


def delete_persons(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "delete_persons", members.delete_persons(_reg(spark, path), AS_OF))


def remove_from_family(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "remove_from_family", members.remove_from_family(_reg(spark, path), AS_OF))


def delete_families(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "delete_families", members.delete_families(_reg(spark, path), AS_OF))


def set_family_heads(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "set_family_heads", members.set_family_heads(_reg(spark, path), AS_OF))


def move_persons(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "move_persons", members.move_persons(_reg(spark, path), AS_OF))


def suspend_coverage(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "suspend_coverage", members.suspend_coverage(_reg(spark, path)))


def activate_coverage(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "activate_coverage", members.activate_coverage(_reg(spark, path), AS_OF))


def cancel_coverage(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "cancel_coverage", members.cancel_coverage(_reg(spark, path), AS_OF))


def attach_family_policies(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import members
    return _written(spark, "attach_family_policies", members.attach_family_policies(_reg(spark, path), AS_OF))


def person_upsert_batch(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import upserts
    return _written(spark, "person_upsert_batch",
                    upserts.upsert_persons(_reg(spark, path), AS_OF, config=NUMBER_CONFIG))


def upsert_families(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import upserts
    return _written(spark, "upsert_families", upserts.upsert_families(_reg(spark, path), AS_OF, config=NUMBER_CONFIG))


def enroll_households(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes.enroll import enroll_households as enroll
    return _written(spark, "enroll_households", enroll(_reg(spark, path), AS_OF))


def upsert_photos(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import upserts
    return _written(spark, "upsert_photos", upserts.upsert_photos(_reg(spark, path), AS_OF))


def match_submitted_photos(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes import submitted
    return _written(spark, "match_submitted_photos", submitted.match_submitted_photos(_reg(spark, path), AS_OF))


def merge_duplicate_people(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes.merge import merge_people
    reg = _reg(spark, path)
    return _written(spark, "merge_duplicate_people", merge_people(reg, duplicates.duplicate_people(reg), AS_OF))


def repair_history(spark: SparkSession, path: str) -> DataFrame:
    """The versioned tables, written anew so that no two versions of an entity overlap."""
    from kinroll.session import new_work_dir
    root = new_work_dir(spark, "repair_history")
    tables = history.versioned_tables(_reg(spark, path))
    history.repaired_periods(tables).write.partitionBy("table_name").parquet(f"{root}/periods")
    periods = spark.read.schema(history.PERIODS).parquet(f"{root}/periods").select("table_name", "entity_id", "version_id",
                                                                                 "valid_from", "valid_to")
    for name, table in tables.items():
        history.with_periods(table, periods.filter(F.col("table_name") == name)).write.parquet(f"{root}/{name}")
    return periods


def link_changes(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes.common import ChangeResult
    from kinroll.session import new_work_dir
    links = enrich.link_changes(_reg(spark, path))
    root = new_work_dir(spark, "link_changes")
    persons = links.filter(F.col("entity") == "person").select(
        "request_id", "client_change_id", F.col("entity_id").alias("person_id"))
    families = links.filter(F.col("entity") == "family").select(
        "request_id", "client_change_id", F.col("entity_id").alias("family_id"))
    ChangeResult(outcome=links.select("request_id", "entity", "entity_id"),
                 extra={"person_change": persons, "family_change": families}).write(root)
    return spark.read.parquet(f"{root}/outcome")


def record_renewal_details(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.operators.changes.upserts import record_renewal_details as record
    from kinroll.session import new_work_dir
    stamp = dt.datetime.combine(AS_OF, dt.time())
    due = reports.photos_due(_reg(spark, path), AS_OF)
    root = new_work_dir(spark, "record_renewal_details")
    table = f"{root}/renewal_detail"
    empty = spark.createDataFrame([], "renewal_id bigint, person_id bigint, validity_from timestamp_ntz,"
                                      " validity_to timestamp_ntz, audit_user_id int")
    empty.write.parquet(table)
    inserted = record(due, spark.read.parquet(table), stamp)
    inserted.write.mode("overwrite").parquet(f"{root}/inserted")
    spark.read.parquet(f"{root}/inserted").write.mode("append").parquet(table)
    return spark.read.parquet(f"{root}/inserted").select("renewal_id", "person_id", "validity_from",
                                                         "audit_user_id")


# --- sources, sinks and streams ---------------------------------------------

def registry_load(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.sources.load import registry_load as load
    return load(spark, path, new_work_dir(spark, "registry_load"))


def export_persons(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.sources import export
    target = new_work_dir(spark, "export_persons")
    export.export_persons(_main_person_search(spark, path),
                          [("chf_id", "insurance_number"), ("last_name", "last_name"),
                           ("other_names", "other_names"), ("dob", "birth_date")], target)
    return spark.read.schema("insurance_number string, last_name string, other_names string, birth_date date").option(
        "header", "true").csv(target)


def registry_delta(spark: SparkSession, path: str) -> DataFrame:
    """People who changed between two instants: the full rows of added and changed
    people and the ids of removed ones are written for offline copies to take in."""
    from kinroll.session import new_work_dir
    root = new_work_dir(spark, "registry_delta")
    delta = cut_lineage(versions.version_delta(_reg(spark, path).insuree, dt.datetime(2022, 1, 1), dt.datetime(2024, 1, 1)))
    delta.filter(F.col("version").isNotNull()).select("version.*").write.parquet(f"{root}/people")
    delta.filter(F.col("version").isNull()).select(F.col("entity_id").alias("person_id")).write.parquet(f"{root}/removed")
    return delta.select(F.col("entity_id").alias("person_id"), "change", F.col("version.id").alias("version_id"))


def read_photos(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.sources import photos
    return photos.read_photos(_reg(spark, path).insuree_photo, new_work_dir(spark, "photo_root"))


def write_photos(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.sources import photos
    root = new_work_dir(spark, "photo_store")
    written, updated = photos.write_photos(_reg(spark, path).insuree_photo, root, AS_OF)
    written.write.parquet(f"{root}/_written")
    updated.write.parquet(f"{root}/_insuree_photo")
    return spark.read.parquet(f"{root}/_written")


def generate_registry(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.sources.generate import generate_registry as generate
    root = new_work_dir(spark, "generated")
    reg = _reg(spark, path)
    tables = generate(spark, reg, households=1000, members=4, with_policy=True, seed=1)
    out = None
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
        row = spark.read.parquet(f"{root}/{name}").agg(F.lit(name).alias("table_name"),
                                                      F.count(F.lit(1)).alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out


def change_feed_dedup(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.streaming import feed
    return feed.change_feed_dedup(spark, f"{path.rstrip('/')}/change_request.parquet",
                                  new_work_dir(spark, "feed_dedup"))


def change_feed_status_counts(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.streaming import feed
    return feed.change_feed_status_counts(spark, f"{path.rstrip('/')}/change_request.parquet",
                                          new_work_dir(spark, "feed_counts"))


def change_stream_apply(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.streaming import apply
    return apply.change_stream_apply(spark, path, new_work_dir(spark, "feed_apply"), AS_OF, NUMBER_CONFIG)


def change_outcomes(spark: SparkSession, path: str) -> DataFrame:
    from kinroll.session import new_work_dir
    from kinroll.streaming import apply
    return apply.change_outcomes(spark, path, new_work_dir(spark, "feed_outcomes"), AS_OF, NUMBER_CONFIG)
