"""Whether people were covered on the day they came for care."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinroll.config import DEFAULT_CONFIG
from kinroll.operators.joins import NULL_KEY_SPREAD
from kinroll.operators.versions import entity_key, valid_on
from kinroll.sources.registry import Registry


def runs_across(day: Column) -> Column:
    """Coverage from ``effective_date`` to ``expiry_date``, both included, holds on ``day``.

    Without an effective date it never holds; without an expiry it has no end.
    """
    expiry = F.col("expiry_date")
    return F.col("effective_date").isNotNull() & (F.col("effective_date") <= day) & (expiry.isNull() | (expiry >= day))


def eligibility_check(reg: Registry, visits: DataFrame,
                      placeholders: Sequence[str] = DEFAULT_CONFIG.placeholder_numbers) -> DataFrame:
    """One row per distinct visit (``chf_id``, ``visit_date``): who came, and under which policies they were covered.

    Both the number's holder and their coverage are those of that day, from any stored
    version.  ``outcome`` is ``unknown`` without a holder, ``ambiguous`` with several,
    else ``covered`` or ``not_covered``.  Placeholder numbers have no holder.
    """
    day = F.col("visit_date")
    numbers = reg.insuree.filter(~F.col("chf_id").isin(*placeholders)).select(
        F.col("chf_id").alias("_number"), entity_key(reg.insuree).alias("_holder"), "validity_from", "validity_to")
    # Repeated visits go first, so a missing or placeholder number leaves one row per day.
    held = (visits.select("chf_id", "visit_date").distinct()
            .join(numbers, (F.col("chf_id") == F.col("_number")) & valid_on(day), "left")
            .groupBy("chf_id", "visit_date").agg(F.min("_holder").alias("_first"), F.max("_holder").alias("_last"))
            .withColumn("person_id", F.when(F.col("_first") == F.col("_last"), F.col("_first"))))
    # Visits without a single holder are many; keys that match nobody spread them over the tasks.
    nobody = -(F.lit(1) + F.pmod(F.xxhash64("chf_id", "visit_date"), F.lit(NULL_KEY_SPREAD)))
    cover = reg.coverage.select(F.col("person_id").alias("_person"), "policy_id", "effective_date", "expiry_date",
                                "validity_from", "validity_to")
    covered = (held.withColumn("_key", F.coalesce("person_id", nobody))
               .join(cover, (F.col("_key") == F.col("_person")) & valid_on(day) & runs_across(day), "left")
               .groupBy("_key", "chf_id", "visit_date", "_first", "person_id")
               .agg(F.count("_person").alias("_rows"), F.sort_array(F.collect_set("policy_id")).alias("policy_ids")))
    outcome = (F.when(F.col("_first").isNull(), "unknown").when(F.col("person_id").isNull(), "ambiguous")
               .when(F.col("_rows") > 0, "covered").otherwise("not_covered"))
    return covered.select("chf_id", "visit_date", outcome.alias("outcome"), "person_id", "policy_ids")
