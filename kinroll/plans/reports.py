"""The registry reports, as lazy DataFrames that the caller writes.

Outer-join semantics are kept exactly: photo and policy validity is tested
after the left join, so a person with no photo row (or a household with no
policy row) passes while one with only closed rows does not.  To keep the
members x photos x policies fan-out from growing, photos are first reduced to
one flag per person and policies to distinct (household, officer) pairs,
which preserves that rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinroll.config import DEFAULT_CONFIG, RegistryConfig
from kinroll.functions import dates, labels
from kinroll.operators.joins import lookup
from kinroll.operators.locations import location_subtree, officers_in_area, registry_paths
from kinroll.operators.summaries import latest_policies, mark_originals, unenrolled_submissions
from kinroll.operators.versions import current, live
from kinroll.sources.registry import Registry

MISSING_PHOTO_COLUMNS = ("chf_id", "last_name", "other_names", "gender", "head", "district_name",
                         "ward_name", "village_name", "officer_code", "officer_last_name",
                         "officer_other_names")


def _open_households(reg: Registry, location_id: int | None) -> DataFrame:
    """Current households whose four location levels exist, are current and lie
    in the subtree of ``location_id`` (0 means everywhere)."""
    paths = registry_paths(reg).filter("all_current")
    if location_id not in (0,):
        subtree = location_subtree(reg.area, location_id, reg.small("area")).select(F.col("id").alias("_node"))
        if reg.small("area"):
            subtree = F.broadcast(subtree)
        paths = paths.join(subtree, F.col("village_id") == F.col("_node"), "left_semi")
    return (current(reg.household)
            .join(paths.select("village_id", "ward_name", "district_name", "village_name"),
                  F.col("location_id") == F.col("village_id")))


def missing_photos(reg: Registry, as_of: dt.date, officer_id: int = 0,
                   location_id: int | None = 0) -> DataFrame:
    """People with no current photo file, listed by their household's policy officer."""
    households = _open_households(reg, location_id).select(
        F.col("id").alias("_fam"), "district_name", "ward_name", "village_name")
    members = current(reg.insuree).select("id", "family_id", "chf_id", "last_name", "other_names",
                                          "gender", "head")
    people = members.join(households, F.col("family_id") == F.col("_fam"))

    # One row per household with the officers of its current policies: a household
    # without any policy passes with no officer, one with only closed policies fails.
    sold = F.when(F.col("validity_to").isNull(), F.struct(F.col("officer_id").alias("_officer")))
    policies = (reg.family_policy.filter(F.col("family_id").isNotNull())
                .groupBy(F.col("family_id").alias("_pfam")).agg(F.collect_set(sold).alias("_sold")))
    people = (people.join(policies, F.col("family_id") == F.col("_pfam"), "left")
              .filter(F.col("_pfam").isNull() | (F.size("_sold") > 0))
              .select("*", F.inline_outer("_sold")).drop("_sold"))
    if officer_id != 0:
        people = people.filter(F.col("_officer") == F.lit(officer_id))

    # Photos are keyed by person, so they join after every household-keyed
    # step: the member stream is shuffled by household once, then by person.
    photos = reg.insuree_photo.groupBy(F.col("person_id").alias("_pid")).agg(
        F.bool_or(F.col("validity_to").isNull()
                  & F.coalesce(F.trim(F.col("filename")) == "", F.lit(True))).alias("_blank_current"))
    people = (people.join(photos, F.col("id") == F.col("_pid"), "left")
              .filter(F.col("_pid").isNull() | F.col("_blank_current")))

    officers = reg.enrollment_officer.select(
        F.col("id").alias("_oid"), F.col("code").alias("officer_code"),
        F.col("last_name").alias("officer_last_name"),
        F.col("other_names").alias("officer_other_names"), "works_to")
    rows = lookup(people, "_officer", officers, "_oid")
    distinct = rows.select(*MISSING_PHOTO_COLUMNS, "works_to").distinct()
    return (distinct.select(*MISSING_PHOTO_COLUMNS,
                            dates.officer_status(F.col("works_to"), as_of).alias("officer_status"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in
                       ("district_name", "officer_code", "ward_name", "village_name")]))


def missing_photo_counts_by_district(report: DataFrame) -> DataFrame:
    return report.groupBy("district_name").agg(F.count(F.lit(1)).alias("report_rows"),
                                               F.countDistinct("chf_id").alias("people"))


def report_sections(report: DataFrame, keys: Sequence[str] = ("district_name", "officer_code",
                                                              "ward_name", "village_name")) -> DataFrame:
    """Marks the rows that open a new section at each key of the report's order.

    A row opens the section of key k when it is the first row, in report
    order, of its (keys[0..k]) group.  The first row of each group is found by
    aggregation (a minimum over the row's sort tuple) and joined back, so no
    window has to sort a whole district in one task.  Rows equal in every
    column are indistinguishable and open a section together.
    """
    rest = [c for c in report.columns if c not in keys]
    # NULL sorts last in the report, but first within a struct.
    tuple_col = F.struct(*[part for c in [*keys, *rest] for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    out = report.withColumn("_sort", tuple_col)
    for depth, key in enumerate(keys, start=1):
        prefix = list(keys[:depth])
        firsts = (out.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(prefix)])
                  .agg(F.min("_sort").alias("_first")))
        cond = F.col("_sort") == F.col("_first")
        for i, c in enumerate(prefix):
            cond = cond & F.col(c).eqNullSafe(F.col(f"_k{i}"))
        name = f"opens_{key.removesuffix('_name').removesuffix('_code')}"
        out = (out.join(firsts, cond, "left")
               .withColumn(name, F.col("_first").isNotNull())
               .drop("_first", *[f"_k{i}" for i in range(len(prefix))]))
    return out.orderBy("_sort").drop("_sort")


def enrolled_families(reg: Registry, date_from: dt.date, date_to: dt.date, location_id: int) -> DataFrame:
    """People enrolled in one village, with their household's latest current policy."""
    paths = registry_paths(reg).filter((F.col("village_id") == F.lit(location_id)) & F.col("all_current"))
    households = (reg.household.filter(F.col("location_id") == F.lit(location_id))
                  .join(paths, F.col("location_id") == F.col("village_id"))
                  .select(F.col("id").alias("_fam"), "head_person_id", "region_name", "district_name",
                          "ward_name", "village_name"))
    # Compared as it is stored, the date reaches the scan.
    people = current(reg.insuree).filter(
        (F.col("validity_from") >= F.lit(date_from)) & (F.col("validity_from") < F.lit(date_to + dt.timedelta(days=1))))
    people = people.join(households, F.col("family_id") == F.col("_fam"))
    heads = reg.insuree.filter(F.col("legacy_id").isNull()).select(
        F.col("id").alias("_head"), F.col("head").alias("is_head"))
    people = lookup(people, "head_person_id", heads, "_head")

    # Only the village's policies are ranked.
    reg = reg.with_tables(family_policy=reg.family_policy.join(
        households.select("_fam"), F.col("family_id") == F.col("_fam"), "left_semi"))
    has_policy = (reg.family_policy.select(F.col("family_id").alias("_hp_fam")).distinct()
                  .withColumn("_has_policy", F.lit(True)))
    latest = latest_policies(reg).select(F.col("policy_id"), F.col("family_id").alias("_pfam"),
                                         F.col("status").alias("_status"))
    rows = (people.join(latest, F.col("family_id") == F.col("_pfam"), "left")
            .join(has_policy, F.col("family_id") == F.col("_hp_fam"), "left")
            .filter(F.col("policy_id").isNotNull() | F.col("_has_policy").isNull()))
    return rows.select(
        F.col("id").alias("person_id"), "policy_id", "region_name", "district_name", "ward_name",
        "village_name", "is_head", F.col("head").alias("member_is_head"), "chf_id", "last_name",
        "other_names", F.to_date("validity_from").alias("enroll_date"),
        labels.policy_status_label(F.col("_status")).alias("policy_status"))


def family_overview(reg: Registry, date_from: dt.date | None, date_to: dt.date | None,
                    districts: Iterable[int] | None = None) -> DataFrame:
    """People whose record started in the period, by household district, ward and village.

    Soft-deleted people are included; history copies are not.  The upper
    bound is midnight after ``date_to``, inclusive.
    """
    people = reg.insuree.filter(F.col("legacy_id").isNull())
    if date_from is not None:
        people = people.filter(F.col("validity_from") >= F.lit(dt.datetime.combine(date_from, dt.time())))
    if date_to is not None:
        upper = dt.datetime.combine(date_to + dt.timedelta(days=1), dt.time())
        people = people.filter(F.col("validity_from") <= F.lit(upper))
    households = reg.household.select(F.col("id").alias("_hh"), F.col("legacy_id").alias("_hh_legacy"),
                                      F.col("location_id").alias("_village"))
    placed = lookup(people, "family_id", households, "_hh").filter(F.col("_hh_legacy").isNull())
    paths = registry_paths(reg).select(F.col("village_id").alias("_pv"), "village_name",
                                           "ward_name", "district_name", "district_id")
    placed = placed.join(paths, F.col("_village") == F.col("_pv"), "left")
    if districts is not None:
        placed = placed.filter(F.col("district_id").isin(list(districts)))
    return (placed.select(F.col("id").alias("person_id"), "chf_id", "other_names", "last_name",
                          F.col("validity_from").alias("enroll_date"), "village_name", "ward_name",
                          "district_name")
            .orderBy(*[F.col(c).asc_nulls_last() for c in
                       ("district_name", "ward_name", "village_name", "chf_id")]))


def pending_enrollment(reg: Registry, as_of: dt.date, date_from: dt.date | None,
                       date_to: dt.date | None, officer_id: int = 0, location_id: int = 0) -> DataFrame:
    """Latest photo per officer and never-enrolled number, with duplicates marked.

    The latest date is taken first and the original/duplicate mark after it,
    so a duplicate is relative to the filtered rows.
    """
    subs = unenrolled_submissions(reg)
    if date_from is None or date_to is None:
        subs = subs.limit(0)
    else:
        subs = subs.filter(F.col("photo_date").between(F.lit(date_from), F.lit(date_to)))
    officers = officers_in_area(reg.enrollment_officer, reg.area, location_id, reg.small("area"))
    if officer_id != 0:
        officers = officers.filter(F.col("id") == F.lit(officer_id))
    officers = officers.select(F.col("id").alias("officer_id"), F.col("code").alias("_code"),
                               F.col("last_name").alias("officer_last_name"),
                               F.col("other_names").alias("officer_other_names"), "works_to")
    joined = subs.join(officers, F.col("officer_code") == F.col("_code"))
    latest = (joined.groupBy("officer_id", F.col("_code").alias("officer_code"), "officer_last_name",
                             "officer_other_names", "works_to", "chf_id")
              .agg(F.max("photo_date").alias("photo_date")))
    marked = mark_originals(latest)
    return marked.select(
        "officer_id", "officer_code", "officer_last_name", "officer_other_names", "chf_id", "photo_date",
        F.when(F.col("is_original") == 1, F.lit("")).otherwise(F.lit(labels.DUPLICATE_LABEL))
        .alias("duplicate_label"),
        "is_original", dates.officer_status(F.col("works_to"), as_of).alias("officer_status"))


def photos_due(reg: Registry, as_of: dt.date, config: RegistryConfig = DEFAULT_CONFIG,
               renewals: DataFrame | None = None) -> DataFrame:
    """Per renewal, the household members whose photo must be retaken."""
    due_renewals = reg.policy_renewal if renewals is None else renewals
    renewing = live(reg.insuree).select(F.col("id").alias("_rp"), F.col("family_id").alias("_rfam"))
    families = (due_renewals.select(F.col("id").alias("renewal_id"), "person_id")
                .join(renewing, F.col("person_id") == F.col("_rp"))
                .filter(F.col("_rfam").isNotNull())
                .select("renewal_id", "_rfam"))
    with_photo = reg.insuree_photo.select(F.col("person_id").alias("_ph_pid")).distinct()
    members = (current(reg.insuree).filter(F.col("family_id").isNotNull())
               .join(with_photo, F.col("id") == F.col("_ph_pid"), "left_semi")
               .select(F.col("id").alias("person_id"), "family_id", "photo_date", "dob"))
    adult_cut = dates.months_before(as_of, config.adult_photo_months)
    child_cut = dates.months_before(as_of, config.child_photo_months)
    child = F.coalesce(F.col("dob") > dates.months_before(as_of, 12 * config.age_of_majority), F.lit(False))
    due = (F.col("photo_date").isNull() | (F.col("photo_date") <= adult_cut)
           | ((F.col("photo_date") <= child_cut) & child))
    return (families.join(members.filter(due), F.col("_rfam") == F.col("family_id"))
            .select("renewal_id", "person_id").distinct())
