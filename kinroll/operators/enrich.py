"""Lookups that enrich people and households with related rows.

Related rows are looked up by id with no validity test.  Dimensions of fixed
size are broadcast; household, photo and policy lookups are shuffle joins
that adaptive execution may turn into broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinroll.functions import labels
from kinroll.operators.joins import lookup
from kinroll.operators.locations import registry_paths
from kinroll.operators.search import named_uuids
from kinroll.operators.versions import current
from kinroll.sources.registry import Registry, dimension


def _path_names(df: DataFrame, reg: Registry, village_col: str) -> DataFrame:
    paths = registry_paths(reg).select(
        F.col("village_id").alias("_pv"), "village_name", "ward_name", "district_name", "region_name")
    return df.join(paths, F.col(village_col) == F.col("_pv"), "left").drop("_pv")


def person_profiles(reg: Registry) -> DataFrame:
    """Current people with household uuid, village path, photo file and reason label."""
    people = current(reg.insuree)
    households = reg.household.select(F.col("id").alias("_hh"), F.col("uuid").alias("family_uuid"),
                                      F.col("location_id").alias("_hh_village"))
    out = lookup(people, "family_id", households, "_hh")
    out = out.withColumn("village_id", F.coalesce(F.when(F.col("current_village_id") != 0,
                                                         F.col("current_village_id")),
                                                  F.col("_hh_village")))
    out = _path_names(out, reg, "village_id")
    photos = reg.insuree_photo.select(F.col("id").alias("_ph"), F.col("filename").alias("photo_filename"))
    out = lookup(out, "photo_id", photos, "_ph")
    reasons = dimension(reg, "status_reason").select(
        F.col("id").alias("_sr"), F.col("label").alias("status_reason_label"))
    out = out.join(reasons, F.col("status_reason_id") == F.col("_sr"), "left")
    return out.select("id", "family_uuid", "village_id", "village_name", "ward_name",
                      "district_name", "region_name", "photo_filename", "status_reason_label")


def family_profiles(reg: Registry) -> DataFrame:
    """Current households with their head person and village path."""
    households = current(reg.household)
    heads = reg.insuree.select(F.col("id").alias("_head"), F.col("uuid").alias("head_uuid"),
                               F.col("chf_id").alias("head_chf_id"),
                               F.col("last_name").alias("head_last_name"))
    out = lookup(households, "head_person_id", heads, "_head")
    out = _path_names(out, reg, "location_id")
    return out.select("id", "head_uuid", "head_chf_id", "head_last_name", "village_name",
                      "ward_name", "district_name", "region_name")


def head_flag_check(reg: Registry) -> DataFrame:
    """Whether the household's head pointer names the person, beside the stored flag."""
    people = current(reg.insuree)
    households = reg.household.select(F.col("id").alias("_hh"), F.col("head_person_id").alias("_head"))
    out = lookup(people, "family_id", households, "_hh")
    is_head = F.when(F.col("_hh").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_head") == F.col("id"), F.lit(False)))
    return out.select("id", is_head.alias("is_family_head"), F.col("head").alias("stored_head"))


def display_labels(reg: Registry) -> DataFrame:
    """Display strings: number and names, names alone, photo officer, formatted dates."""
    people = current(reg.insuree)
    photos = reg.insuree_photo.select(F.col("id").alias("_ph"), F.col("officer_id").alias("_ph_officer"))
    officers = reg.enrollment_officer.select(F.col("id").alias("_off"), F.col("code").alias("_oc"),
                                             F.col("last_name").alias("_ol"),
                                             F.col("other_names").alias("_oo"))
    out = lookup(people, "photo_id", photos, "_ph")
    out = lookup(out, "_ph_officer", officers, "_off")
    return out.select(
        "id",
        labels.person_label(F.col("chf_id"), F.col("last_name"), F.col("other_names")).alias("full_label"),
        labels.name_label(F.col("last_name"), F.col("other_names")).alias("name_label"),
        labels.officer_label(F.col("_oc"), F.col("_ol"), F.col("_oo")).alias("officer_label"),
        labels.day_month_year(F.col("dob")).alias("dob_dmy"),
        labels.year_month_day(F.col("dob")).alias("dob_ymd"))


def coverage_inquiry(reg: Registry) -> DataFrame:
    """Per current person, sorted lists of their photos and coverage (any version)."""
    people = current(reg.insuree).select("id")
    photos = (reg.insuree_photo
              .groupBy(F.col("person_id").alias("_pid"))
              .agg(F.sort_array(F.collect_list(F.struct("id", "date", "filename"))).alias("photos")))
    products = dimension(reg, "product_plan").select(
        F.col("id").alias("_prod"), F.col("code").alias("product_code"))
    policies = reg.family_policy.select(F.col("id").alias("_pol"), F.col("product_id"))
    cov = (reg.coverage.select(F.col("id").alias("coverage_id"), "person_id", "policy_id", "expiry_date")
           .join(policies, F.col("policy_id") == F.col("_pol"), "left")
           .join(products, F.col("product_id") == F.col("_prod"), "left"))
    coverage = (cov.groupBy(F.col("person_id").alias("_cid"))
                .agg(F.sort_array(F.collect_list(
                    F.struct("coverage_id", "policy_id", "product_code", "expiry_date"))).alias("coverage")))
    empty_photos = F.array().cast("array<struct<id:bigint,date:date,filename:string>>")
    empty_cov = F.array().cast(
        "array<struct<coverage_id:bigint,policy_id:bigint,product_code:string,expiry_date:date>>")
    return (people.join(photos, F.col("id") == F.col("_pid"), "left")
            .join(coverage, F.col("id") == F.col("_cid"), "left")
            .select("id", F.coalesce("photos", empty_photos).alias("photos"),
                    F.coalesce("coverage", empty_cov).alias("coverage")))


def pending_change_ids(reg: Registry) -> DataFrame:
    """Per current person, the client id of their first pending change request."""
    pending = reg.change_request.filter((F.col("status") == 0) & F.col("client_change_id").isNotNull())
    named = named_uuids(pending.select("seq", "client_change_id", "person_uuid", "target_uuids"))
    first = named.groupBy("named_uuid").agg(
        F.min_by("client_change_id", F.struct("seq", "client_change_id")).alias("pending_change_id"))
    people = current(reg.insuree).select("id", F.lower("uuid").alias("_uuid"))
    return (people.join(first, F.col("_uuid") == F.col("named_uuid"), "left")
            .select("id", "pending_change_id"))


def link_targets(reg: Registry) -> DataFrame:
    """(uuid, entity, entity_id) of current people and households, uuids lower-cased."""
    people = current(reg.insuree).select(F.lower("uuid").alias("_uuid"), F.lit("person").alias("entity"),
                                         F.col("id").alias("entity_id"))
    families = current(reg.household).select(F.lower("uuid").alias("_uuid"),
                                             F.lit("family").alias("entity"),
                                             F.col("id").alias("entity_id"))
    return people.unionByName(families)


def link_changes(reg: Registry, requests: DataFrame | None = None) -> DataFrame:
    """Audit links from each request to the existing people and households it names."""
    feed = reg.change_request if requests is None else requests
    distinct = feed.select("request_id", "client_change_id", "person_uuid", "family_uuid",
                           "target_uuids").dropDuplicates(["request_id"])
    named = named_uuids(distinct, ("person_uuid", "family_uuid"))
    return (named.join(link_targets(reg), F.col("named_uuid") == F.col("_uuid"))
            .select("request_id", "entity", "entity_id", "client_change_id")
            .dropDuplicates(["request_id", "entity", "entity_id"]))
