"""Figures per insurance product and month, for pricing and planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinroll.operators.versions import current
from kinroll.sources.registry import Registry


def covered_days_by_product(reg: Registry, first: dt.date, last: dt.date) -> DataFrame:
    """People covered and distinct person-days of cover per product and month of a period.

    Coverage runs from ``effective_date`` to ``expiry_date``, both included; without an
    expiry it has no end.  Repeated or overlapping coverage of a person under one
    product counts once: each row adds only the days after all earlier rows' ends.
    Days are never listed; a row yields one row per month that it adds to.
    """
    rows = current(reg.coverage).filter(F.col("person_id").isNotNull()).select(
        "person_id", "policy_id", F.greatest("effective_date", F.lit(first)).alias("from"),
        F.least(F.coalesce("expiry_date", F.lit(last)), F.lit(last)).alias("to"), "effective_date")
    rows = rows.filter(F.col("effective_date").isNotNull() & (F.col("from") <= F.col("to")))
    policies = reg.family_policy.select(F.col("id").alias("policy_id"), "product_id")
    earlier = (Window.partitionBy("product_id", "person_id").orderBy("from", "to")
               .rowsBetween(Window.unboundedPreceding, -1))
    added = (rows.join(policies, "policy_id", "left")
             .withColumn("from", F.greatest("from", F.date_add(F.max("to").over(earlier), 1)))
             .filter(F.col("from") <= F.col("to")))
    month = F.explode(F.sequence(F.trunc("from", "month"), F.trunc("to", "month"), F.expr("INTERVAL 1 MONTH")))
    days = F.datediff(F.least("to", F.last_day("month")), F.greatest("from", "month")) + 1
    return (added.select("product_id", "person_id", "from", "to", month.alias("month"))
            .groupBy("product_id", "month", "person_id").agg(F.sum(days).alias("days"))
            .groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("people"), F.sum("days").alias("covered_days")))


def renewal_rate_by_product(reg: Registry, as_of: dt.date, grace_days: int = 90) -> DataFrame:
    """Ended policies, and those that their household renewed, per product and month of expiry.

    A policy has ended once its expiry and the grace period lie before ``as_of``.  It is
    renewed when the household's next policy, of any product, starts within that period.
    """
    start = F.unix_date("start_date")
    # Policies without a household have no successor; by themselves they don't pile up in one task.
    household = Window.partitionBy("family_id", F.when(F.col("family_id").isNull(), F.col("id")))
    following = household.orderBy(start).rangeBetween(1, Window.unboundedFollowing)
    closes = F.date_add("expiry_date", grace_days)
    renewed = F.col("family_id").isNotNull() & F.col("start_date").isNotNull() & (F.col("next_start") <= closes)
    return (current(reg.family_policy).withColumn("next_start", F.min("start_date").over(following))
            .filter(closes < F.lit(as_of))
            .groupBy("product_id", F.trunc("expiry_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count_if(renewed).alias("renewed"))
            .withColumn("rate", F.col("renewed") / F.col("ended")))
