"""Give people the photos that officers already submitted under their number."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kinroll.config import DEFAULT_CONFIG, RegistryConfig
from kinroll.operators.changes.common import (
    ChangeResult, as_timestamp, created_id, derived_uuid, history_copies, small_side)
from kinroll.operators.versions import current
from kinroll.session import cut_lineage
from kinroll.sources.registry import Registry


def match_submitted_photos(reg: Registry, as_of: dt.date, config: RegistryConfig = DEFAULT_CONFIG) -> ChangeResult:
    """Take over each person's latest submitted photo, where it is later than the one they have.

    A submission counts if one current person alone holds its number and a current
    officer has its code, both exactly as written.  The person's photo row takes the new
    date and officer, and a history copy keeps what it was; whoever had no photo gets a
    row.  A second run finds nothing later and changes nobody.
    """
    numbered = F.col("chf_id").isNotNull() & ~F.col("chf_id").isin(*config.placeholder_numbers)
    officers = current(reg.enrollment_officer).groupBy(F.col("code").alias("_code")).agg(F.min("id").alias("_officer"))
    # The greatest of (date, -officer) is the latest date with the lowest officer id; it combines before the shuffle.
    latest = (reg.submitted_photo.filter(numbered).join(small_side(officers), F.col("officer_code") == F.col("_code"))
              .groupBy(F.col("chf_id").alias("_number"))
              .agg(F.max(F.struct(F.col("photo_date").alias("date"), (-F.col("_officer")).alias("officer"))).alias("_new")))
    holders = (current(reg.insuree).filter(numbered).groupBy("chf_id")
               .agg(F.count(F.lit(1)).alias("_holders"), F.min("id").alias("_person"), F.min("photo_date").alias("_had"))
               .filter("_holders = 1"))
    later = F.col("_had").isNull() | (F.col("_new.date") > F.col("_had"))
    outcome = cut_lineage(holders.join(latest, F.col("chf_id") == F.col("_number")).filter(later).select(
        F.col("_person").alias("person_id"), F.col("_new.date").alias("photo_date"),
        (-F.col("_new.officer")).alias("officer_id"), F.col("_had").alias("old_photo_date")))
    updates = small_side(outcome.select(F.col("person_id").alias("_person"), F.col("photo_date").alias("_date"),
                                        F.col("officer_id").alias("_officer")))
    stamp, role = as_timestamp(as_of), F.lit(as_of.isoformat())
    people = cut_lineage(current(reg.insuree).join(updates, F.col("id") == F.col("_person")))
    held = small_side(people.select(F.col("photo_id").alias("_photo"), "_person", "_date", "_officer"))
    photos, columns = reg.insuree_photo, reg.insuree_photo.columns
    replaced = cut_lineage(current(photos).join(held, (F.col("id") == F.col("_photo")) & (F.col("person_id") == F.col("_person"))))
    kept = replaced.select(F.col("_person").alias("_has"))
    people = people.join(small_side(kept), F.col("_person") == F.col("_has"), "left")
    new_values = {"date": F.col("_date"), "officer_id": F.col("_officer"), "validity_from": stamp,
                  **{c: F.lit(None).cast("string") for c in ("folder", "filename", "photo")}}
    first_photos = people.filter(F.col("_has").isNull()).select(*[{
        **new_values, "id": created_id(F.col("_person")), "person_id": F.col("_person"), "chf_id": F.col("chf_id"),
        "uuid": derived_uuid(F.col("uuid"), "submitted", role), "audit_user_id": F.col("audit_user_id"),
    }.get(c, F.lit(None)).cast(photos.schema[c].dataType).alias(c) for c in columns])
    photo_rows = (replaced.withColumns(new_values).select(*columns).unionByName(first_photos)
                  .unionByName(history_copies(replaced, columns, as_of, derived_uuid(F.col("uuid"), "history", role))))
    person_rows = people.withColumns({
        "photo_id": F.when(F.col("_has").isNull(), created_id(F.col("_person"))).otherwise(F.col("photo_id")),
        "photo_date": F.col("_date"), "validity_from": stamp}).select(*reg.insuree.columns)
    person_rows = person_rows.unionByName(
        history_copies(people, reg.insuree.columns, as_of, derived_uuid(F.col("uuid"), "history", role)))
    return ChangeResult(outcome=outcome, changes={"insuree_photo": photo_rows, "insuree": person_rows}, base=reg)
