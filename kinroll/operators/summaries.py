"""Aggregations, rankings and derived columns over whole tables.

Rankings per group (latest policy per household, original submission per
number) are computed as an aggregate joined back, not as a window, so a hot
group (a NULL number, one busy officer) is combined map-side instead of being
sorted in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinroll.config import DEFAULT_CONFIG, RegistryConfig
from kinroll.functions import dates, json_fields, labels
from kinroll.operators.joins import lookup
from kinroll.operators.locations import clean_village, officers_in_area, registry_paths
from kinroll.operators.versions import current
from kinroll.sources.registry import Registry, dimension


def member_counts(insuree: DataFrame) -> DataFrame:
    """Current members per household id."""
    return (current(insuree).filter(F.col("family_id").isNotNull())
            .groupBy("family_id").agg(F.count(F.lit(1)).alias("member_count")))


def capacity_warnings(reg: Registry) -> DataFrame:
    """Current idle or active policies whose household is already full."""
    policies = current(reg.family_policy).filter(~F.col("status").isin(4, 8))
    products = dimension(reg, "product_plan").select(
        F.col("id").alias("_prod"), F.col("code").alias("product_code"), "max_members")
    counts = member_counts(reg.insuree).withColumnRenamed("family_id", "_fam")
    full = (policies.join(products, F.col("product_id") == F.col("_prod"))
            .filter(F.col("max_members").isNotNull())
            .join(counts, F.col("family_id") == F.col("_fam"), "left")
            .withColumn("member_count", F.coalesce("member_count", F.lit(0)).cast("bigint"))
            .filter(F.col("member_count") >= F.col("max_members")))
    return full.select(F.col("id").alias("policy_id"), "product_code", "start_date", "max_members",
                       "member_count")


def latest_policies(reg: Registry) -> DataFrame:
    """Per household, every current policy with the greatest validity_from (ties stay)."""
    policies = current(reg.family_policy)
    latest = policies.groupBy(F.col("family_id").alias("_fam")).agg(
        F.max("validity_from").alias("_latest"))
    return (policies.join(latest, (F.col("family_id") == F.col("_fam"))
                          & (F.col("validity_from") == F.col("_latest")))
            .select(F.col("id").alias("policy_id"), "family_id", "validity_from", "status"))


def latest_submissions(reg: Registry, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    """Latest photo date per (officer code, number) within inclusive bounds."""
    subs = reg.submitted_photo
    if date_from is None or date_to is None:
        subs = subs.limit(0)
    else:
        subs = subs.filter(F.col("photo_date").between(F.lit(date_from), F.lit(date_to)))
    return subs.groupBy("officer_code", "chf_id").agg(F.max("photo_date").alias("latest_photo_date"))


def unenrolled_submissions(reg: Registry) -> DataFrame:
    """Submissions whose number matches no person row of any version (NULL stays)."""
    enrolled = (reg.insuree.filter(F.col("chf_id").isNotNull())
                .select(F.col("chf_id").alias("_enrolled")).distinct())
    return reg.submitted_photo.join(enrolled, F.col("chf_id") == F.col("_enrolled"), "left_anti")


def mark_originals(df: DataFrame) -> DataFrame:
    """Per number (NULL is one group), the lowest officer id is the original.

    Rows without a number, which may be many, need only one minimum and no join.
    """
    numbered, nameless = df.filter(F.col("chf_id").isNotNull()), df.filter(F.col("chf_id").isNull())
    lowest = numbered.groupBy(F.col("chf_id").alias("_num")).agg(F.min("officer_id").alias("_lowest"))
    marked = numbered.join(lowest, F.col("chf_id") == F.col("_num")).drop("_num").unionByName(
        nameless.withColumn("_lowest", nameless.select(F.min("officer_id")).scalar()))
    return marked.withColumn("is_original", (F.col("officer_id") == F.col("_lowest")).cast("int")).drop("_lowest")


def duplicate_submissions(reg: Registry) -> DataFrame:
    pairs = reg.submitted_photo.select("chf_id", "officer_code").distinct()
    officers = current(reg.enrollment_officer).select(F.col("id").alias("officer_id"),
                                                      F.col("code").alias("_code"))
    joined = pairs.join(officers, F.col("officer_code") == F.col("_code")).select("chf_id", "officer_id")
    return mark_originals(joined.distinct()).select("chf_id", "officer_id", "is_original")


def household_coverage_summary(reg: Registry) -> DataFrame:
    """Per current household: members, policies, active policies, covered members."""
    households = current(reg.household).select(F.col("id").alias("family_id"))
    members = current(reg.insuree).filter(F.col("family_id").isNotNull()).select(
        F.col("id").alias("person_id"), "family_id")
    policies = current(reg.family_policy).select(F.col("id").alias("policy_id"), "family_id", "status")
    member_n = members.groupBy("family_id").agg(F.count(F.lit(1)).alias("members"))
    policy_n = policies.groupBy("family_id").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count(F.when(F.col("status") == 2, True)).alias("active_policies"))
    covered = (current(reg.coverage).select("person_id", "policy_id")
               .join(policies.select("policy_id", "family_id"), "policy_id")
               .join(members, ["person_id", "family_id"])
               .select("family_id", "person_id").distinct()
               .groupBy("family_id").agg(F.count(F.lit(1)).alias("covered_members")))
    out = (households.join(member_n, "family_id", "left").join(policy_n, "family_id", "left")
           .join(covered, "family_id", "left"))
    return out.select("family_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("members", "policies", "active_policies", "covered_members")])


def coverage_expiring_by_product(reg: Registry, as_of: dt.date, days: int = 90) -> DataFrame:
    """Current coverage expiring in [as_of, as_of + days), counted per product."""
    expiring = current(reg.coverage).filter(
        (F.col("expiry_date") >= F.lit(as_of)) & (F.col("expiry_date") < F.date_add(F.lit(as_of), days)))
    policies = reg.family_policy.select(F.col("id").alias("_pol"), "product_id")
    products = dimension(reg, "product_plan").select(
        F.col("id").alias("_prod"), F.col("code").alias("product_code"))
    joined = (expiring.join(policies, F.col("policy_id") == F.col("_pol"), "left")
              .join(products, F.col("product_id") == F.col("_prod"), "left"))
    return joined.groupBy("product_code").agg(F.count(F.lit(1)).alias("rows"),
                                              F.countDistinct("person_id").alias("people"))


def enrollment_by_district_month(reg: Registry) -> DataFrame:
    """Current people by their household's district and the month their record started."""
    people = current(reg.insuree)
    households = reg.household.select(F.col("id").alias("_hh"), F.col("location_id").alias("_village"))
    placed = lookup(people, "family_id", households, "_hh")
    paths = registry_paths(reg).select(F.col("village_id").alias("_pv"), "district_id")
    placed = placed.join(paths, F.col("_village") == F.col("_pv"), "left")
    return (placed.groupBy("district_id", F.trunc("validity_from", "month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("people")))


def policy_status_labels(reg: Registry) -> DataFrame:
    return reg.family_policy.select("id", "status",
                                    labels.policy_status_label(F.col("status")).alias("status_label"))


def officer_status(reg: Registry, as_of: dt.date) -> DataFrame:
    return reg.enrollment_officer.select("id", dates.officer_status(F.col("works_to"), as_of).alias("status"))


def list_officers(reg: Registry, where=None) -> DataFrame:
    officers = current(reg.enrollment_officer)
    if where is not None:
        officers = officers.filter(where)
    return officers.select("id", "code", "last_name", "other_names", "location_id", "works_to")


def officers_in_location(reg: Registry, location_id: int) -> DataFrame:
    return officers_in_area(reg.enrollment_officer, reg.area, location_id, reg.small("area")).select(
        "id", "code")


def status_reasons(reg: Registry, where=None) -> DataFrame:
    """Status reasons of any validity matching ``where``."""
    reasons = reg.status_reason
    if where is not None:
        reasons = reasons.filter(where)
    return reasons.select("id", "code", "label", "status_type")


def code_lists(entries: DataFrame) -> DataFrame:
    """Every entry of the code lists with its place by sort order.

    Equal sort orders share a place; entries without one come last.  The lists
    have a fixed size, so ranking each in one task is cheap.
    """
    order = Window.partitionBy("list").orderBy(F.col("sort_order").asc_nulls_last())
    return entries.select("id", "list", "code", "label", "alt_language", F.rank().over(order).alias("position"))


def clean_legacy_extract(people: DataFrame) -> DataFrame:
    """Village 0 becomes NULL; a missing status becomes AC."""
    return people.withColumns({
        "current_village_id": clean_village(F.col("current_village_id")),
        "status": F.coalesce(F.col("status"), F.lit("AC")),
    })


def person_age(reg: Registry, as_of: dt.date, config: RegistryConfig = DEFAULT_CONFIG) -> DataFrame:
    age = dates.completed_years(F.col("dob"), as_of)
    return current(reg.insuree).select("id", age.alias("age"),
                                       (age >= config.age_of_majority).alias("adult"))


def extension_fields(reg: Registry, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Current people: JSON state of ``json_ext`` and the named top-level fields."""
    raw = F.col("json_ext")
    cols = [json_fields.json_field(raw, name, kind).alias(name) for name, kind in fields]
    return current(reg.insuree).select("id", json_fields.json_state(raw).alias("json_state"), *cols)


def _normal_code(code: Column) -> Column:
    """Officer code as officers store it: upper case, no surrounding spaces."""
    return F.upper(F.trim(code))


def officer_workload(reg: Registry) -> DataFrame:
    """Per current officer: households and policies sold, photos taken, numbers awaiting enrollment.

    ``households`` counts distinct households with a current policy of the
    officer, ``policies`` and ``active_policies`` (status 2) those policies,
    ``photos`` the officer's current photo rows, and ``pending_numbers`` the
    distinct numbers the officer submitted photos for that no person row of
    any version holds.  Submissions name the officer by a code typed by hand,
    so it is compared trimmed and upper-cased.

    Each fact table is reduced to one row per officer before it meets the
    officer table.  The busy officer's rows are combined by partial
    aggregation on every executor, never gathered into one task.
    """
    policies = current(reg.family_policy).filter(F.col("officer_id").isNotNull())
    # Two levels: (officer, household) first, which spreads the busy officer
    # over many partitions, then officer totals from those partial counts.
    policy_n = (policies.groupBy("officer_id", "family_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("status") == 2, True)).alias("_active"))
        .groupBy("officer_id").agg(F.count("family_id").alias("households"),
                                   F.sum("_n").alias("policies"), F.sum("_active").alias("active_policies")))
    photo_n = (current(reg.insuree_photo).groupBy("officer_id")
               .agg(F.count(F.lit(1)).alias("photos")))
    pending = (unenrolled_submissions(reg).filter(F.col("chf_id").isNotNull())
               .select(_normal_code(F.col("officer_code")).alias("_code"), "chf_id").distinct()
               .groupBy("_code").agg(F.count(F.lit(1)).alias("pending_numbers")))
    officers = current(reg.enrollment_officer).select(F.col("id").alias("officer_id"),
                                                      F.col("code").alias("officer_code"))
    out = (officers.join(policy_n, "officer_id", "left")
           .join(photo_n, "officer_id", "left")
           .join(pending, F.col("officer_code") == F.col("_code"), "left"))
    return out.select("officer_id", "officer_code",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("households", "policies", "active_policies", "photos", "pending_numbers")])


def coverage_gaps(reg: Registry) -> DataFrame:
    """Current members of current households missing from an active policy of their household.

    One row per (household, active current policy, current member) with no
    current coverage row for that person on that policy: the enrollments to
    repair.  Members meet policies household by household, so the join emits
    at most members x policies of each household, which is the answer's own
    size bound; the coverage test is an anti join.
    """
    households = current(reg.household).select(F.col("id").alias("family_id"))
    policies = (current(reg.family_policy).filter(F.col("status") == 2)
                .select(F.col("id").alias("policy_id"), "family_id", "product_id", "expiry_date"))
    members = (current(reg.insuree).filter(F.col("family_id").isNotNull())
               .select(F.col("id").alias("person_id"), "family_id", "chf_id"))
    covered = current(reg.coverage).select(F.col("person_id").alias("_cp"), F.col("policy_id").alias("_cpol"))
    pairs = (policies.join(households, "family_id", "left_semi")
             .join(members, "family_id"))
    gaps = pairs.join(covered, (F.col("person_id") == F.col("_cp")) & (F.col("policy_id") == F.col("_cpol")),
                      "left_anti")
    return gaps.select("family_id", "policy_id", "product_id", "expiry_date", "person_id", "chf_id")


def household_size_by_product(reg: Registry) -> DataFrame:
    """Current households per product and number of current members, with the product's member limit.

    A household counts once under each product on which it has a current policy
    that is neither suspended nor expired.
    """
    ended = F.coalesce(F.col("status").isin(4, 8), F.lit(False))
    holds = (current(reg.family_policy).filter(F.col("product_id").isNotNull() & ~ended)
             .select("family_id", "product_id").distinct()
             .join(current(reg.household).select(F.col("id").alias("family_id")), "family_id", "left_semi"))
    sizes = (holds.join(member_counts(reg.insuree), "family_id", "left")
             .groupBy("product_id", F.coalesce("member_count", F.lit(0)).cast("bigint").alias("members"))
             .agg(F.count(F.lit(1)).alias("households")))
    plans = dimension(reg, "product_plan", reg.product_plan.select(
        F.col("id").alias("product_id"), F.col("code").alias("product_code"), "max_members").distinct())
    return sizes.join(plans, "product_id", "left").select(
        "product_id", "product_code", "max_members", "members", "households")
