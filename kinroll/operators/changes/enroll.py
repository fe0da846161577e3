"""Enroll whole households of one registry into a new, empty one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinroll.functions.limits import first_too_long, too_long
from kinroll.operators.audits import status_rule_failed
from kinroll.operators.changes.common import ChangeResult, as_timestamp, densely_numbered
from kinroll.operators.joins import lookup
from kinroll.operators.versions import current
from kinroll.session import cut_lineage
from kinroll.sources.registry import Registry, dimension

# Fields of a person whose length is tested.
TESTED_FIELDS = ("chf_id", "last_name", "other_names", "email", "phone")


def _candidates(source: Registry) -> DataFrame:
    """Current members of current households, with what speaks against enrolling each of them alone."""
    homes = current(source.household).select(
        F.col("id").alias("home"), "head_person_id", too_long("household", "address").alias("_long_address"))
    people = current(source.insuree).join(homes, F.col("family_id") == F.col("home"))
    reasons = dimension(source, "status_reason", current(source.status_reason))
    is_head = F.coalesce(F.col("id") == F.col("head_person_id"), F.lit(False))
    own = (F.when(F.col("dob").isNull() | F.coalesce(F.col("gender"), F.lit("")).isin(""), "missing")
           .when(first_too_long("insuree", TESTED_FIELDS).isNotNull() | (is_head & F.col("_long_address")), "too_long")
           .when(F.col("rule_failed").isNotNull(), "wrong_status"))
    return status_rule_failed(people, reasons).select(
        F.col("id").alias("person_id"), "home", is_head.alias("is_head"), "chf_id", "photo_id", own.alias("own"))


def _first_claims(claims: DataFrame, order: str) -> DataFrame:
    """``winner``: the person who keeps each contested number, the first by ``order``.

    An aggregate combined map-side, as very many people may claim one number.
    """
    return claims.groupBy("chf_id").agg(F.min(F.struct(order, "person_id")).alias("first")).select(
        F.col("first.person_id").alias("winner"), F.col("chf_id").alias("taken"))


def enroll_households(source: Registry, as_of: dt.date) -> ChangeResult:
    """The current households of ``source``, enrolled anew with their members and photos.

    All heads come first, by household, then the other members, by id; a member needs a
    household whose head was enrolled.  A number belongs to the first person enrolled with
    it.  The outcome tells for each person whether they were enrolled or why not.

    The new tables are in ``extra``.  Heads are numbered first, and a household gets the number
    of its head, so one numbering gives all keys: a household's head has its id, and a photo
    that of its person.
    """
    people = cut_lineage(_candidates(source))
    heads, members = people.filter("is_head"), people.filter("NOT is_head")

    able = heads.filter(F.col("own").isNull())
    won = cut_lineage(_first_claims(able.filter(F.col("chf_id").isNotNull()), "home"))
    enrolled = able.join(won, F.col("person_id") == F.col("winner"), "left").filter(
        F.col("chf_id").isNull() | F.col("winner").isNotNull()).select("person_id", "home")
    enrolled = cut_lineage(densely_numbered(enrolled, ("home",), F.lit(0)))
    homes = enrolled.select(F.col("home").alias("open_home"), F.col("_number").alias("family"))

    housed = members.join(homes, F.col("home") == F.col("open_home"), "left")
    claims = housed.filter(F.col("own").isNull() & F.col("family").isNotNull() & F.col("chf_id").isNotNull()).select(
        "chf_id", "person_id", F.lit(1).alias("turn"))
    kept = won.select(F.col("taken").alias("chf_id"), F.col("winner").alias("person_id"), F.lit(0).alias("turn"))
    winners = _first_claims(claims.unionByName(kept).withColumn("order", F.struct("turn", "person_id")), "order")
    told_members = housed.join(winners, F.col("person_id") == F.col("winner"), "left").withColumn("outcome", F.coalesce(
        F.when(F.col("family").isNull(), "no_household"), "own",
        F.when(F.col("chf_id").isNotNull() & F.col("winner").isNull(), "number_taken"), F.lit("enrolled")))
    told_heads = heads.join(enrolled.select(F.col("person_id").alias("_e"), F.col("_number").alias("family")),
                            F.col("person_id") == F.col("_e"), "left").withColumn("outcome", F.coalesce(
                                "own", F.when(F.col("family").isNull(), "number_taken"), F.lit("enrolled")))
    columns = ["person_id", "home", "is_head", "photo_id", "family", "outcome"]
    pictures = source.insuree_photo.filter(F.col("photo") != "").select(F.col("id").alias("_picture"))
    told = cut_lineage(lookup(told_heads.select(columns).unionByName(told_members.select(columns)),
                              "photo_id", pictures, "_picture").withColumn(
        "photo_saved", F.col("_picture").isNotNull() & (F.col("outcome") == "enrolled")).drop("_picture"))

    joined = densely_numbered(told.filter("outcome = 'enrolled' AND NOT is_head"), ("person_id",),
                              F.lit(enrolled.count()))
    keys = cut_lineage(told.filter("outcome = 'enrolled' AND is_head").withColumn("_number", F.col("family"))
                       .unionByName(joined).select(F.col("person_id").alias("_old"), "home", "is_head", "family", "photo_id",
                                                   "photo_saved", F.col("_number").alias("person")))
    stamp = {"validity_from": as_timestamp(as_of)}
    by_head = keys.filter("is_head").select(F.col("home").alias("_home"), "family")
    household = source.household.join(by_head, F.col("id") == F.col("_home")).withColumns(
        {"id": F.col("family"), "head_person_id": F.col("family"), **stamp})
    insuree = source.insuree.drop("photo_id").join(keys, F.col("id") == F.col("_old")).withColumns(
        {"id": F.col("person"), "family_id": F.col("family"), "head": F.col("is_head"),
         "photo_id": F.when(F.col("photo_saved"), F.col("person")), "status": F.coalesce("status", F.lit("AC")), **stamp})
    photo = source.insuree_photo.join(keys.filter("photo_saved").select(F.col("photo_id").alias("_shown"), "person"),
                                      F.col("id") == F.col("_shown")).withColumns(
        {"id": F.col("person"), "person_id": F.col("person"), "validity_to": F.lit(None).cast("timestamp_ntz"),
         "legacy_id": F.lit(None).cast("bigint"), **stamp})
    outcome = told.select("person_id", F.col("home").alias("family_id"), "outcome", "photo_saved")
    return ChangeResult(
        outcome=outcome, rejects=outcome.filter("outcome <> 'enrolled'").select("person_id", F.col("outcome").alias("reason")),
        extra={"household": household.select(source.household.columns), "insuree": insuree.select(source.insuree.columns),
               "insuree_photo": photo.select(source.insuree_photo.columns)})
