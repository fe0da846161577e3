"""Merge people who were registered more than once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinroll.operators.changes.common import ChangeResult, as_timestamp, small_side
from kinroll.operators.versions import current
from kinroll.session import cut_lineage
from kinroll.sources.registry import Registry

# What moves to the person that is kept, and the name of its count.
MOVED = {"coverage": "coverage_moved", "insuree_photo": "photos_moved", "policy_renewal": "renewals_moved"}


def merge_people(reg: Registry, groups: DataFrame, as_of: dt.date) -> ChangeResult:
    """Merge each group of ``groups`` (``id``, ``group_id``) into the person whose id is ``group_id``.

    Every version of the others' coverage, photos and renewals is handed to the person
    kept, and the others are soft-deleted at ``as_of``.  Heads of current households
    can't be deleted: they stay as they are and are listed among the rejects.
    """
    heads = current(reg.household).select(F.col("head_person_id").alias("_head")).filter("_head IS NOT NULL").distinct()
    others = cut_lineage(
        groups.filter("id <> group_id").join(heads, F.col("id") == F.col("_head"), "left")
        .select(F.col("id").alias("person_id"), F.col("group_id").alias("kept_id"),
                F.when(F.col("_head").isNull(), "merged").otherwise("is_head").alias("outcome")))
    merged = small_side(others.filter("outcome = 'merged'").select(F.col("person_id").alias("_was"), "kept_id"))
    outcome, changes = others, {}
    for name, count in MOVED.items():
        table = reg.table(name)
        moved = cut_lineage(table.join(merged, F.col("person_id") == F.col("_was")))
        changes[name] = moved.withColumn("person_id", F.col("kept_id")).select(*table.columns)
        counts = moved.groupBy("_was").agg(F.count(F.lit(1)).alias("_rows"))
        outcome = (outcome.join(counts, F.col("person_id") == F.col("_was"), "left")
                   .withColumn(count, F.coalesce("_rows", F.lit(0)).cast("bigint")).drop("_was", "_rows"))
    changes["insuree"] = (current(reg.insuree).join(merged, F.col("id") == F.col("_was"), "left_semi")
                          .withColumn("validity_to", as_timestamp(as_of)))
    rejects = others.filter("outcome = 'is_head'").select("person_id", "kept_id", F.col("outcome").alias("reason"))
    return ChangeResult(outcome=outcome, changes=changes, base=reg, rejects=rejects)
