"""How many people the scheme reaches, and a copy of them for research."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinroll.operators.changes.common import small_side
from kinroll.operators.eligibility import runs_across
from kinroll.operators.locations import registry_paths
from kinroll.operators.scope import with_places
from kinroll.operators.versions import current, entity_key
from kinroll.session import cut_lineage
from kinroll.sources.registry import Registry


def membership_trend(reg: Registry, first: dt.date, last: dt.date) -> DataFrame:
    """Registered and insured people on the last day of each month, per area and in all (``area_id`` NULL).

    ``first`` and ``last`` are the period's first and last day.  People count in their
    village of today and in every area above it.  Each person yields only the months
    in which they join or leave; running totals per area turn these into numbers.  So
    months are listed per area, never per person.
    """
    after = (last + dt.timedelta(days=1)).replace(day=1)

    def steps(rows: DataFrame, person: Column, start: Column, stop: Column, registered: int) -> DataFrame:
        """+1 in the first month whose last day lies in [start, stop), -1 in the month after the last one."""
        spans = rows.select(person.alias("person_id"), F.greatest(F.trunc(start, "month"), F.lit(first)).alias("from"),
                            F.least(F.trunc(stop, "month"), F.lit(after)).alias("to")).filter(F.col("from") < F.col("to"))
        ends = F.array(F.struct(F.col("from").alias("month"), F.lit(1).alias("step")),
                       F.struct(F.col("to").alias("month"), F.lit(-1).alias("step")))
        return spans.select("person_id", F.inline(ends)).select(
            "person_id", "month", (F.col("step") * registered).alias("rows"), (F.col("step") * (1 - registered)).alias("covers"))

    since, until = F.to_date("validity_from"), F.to_date("validity_to")
    events = steps(reg.insuree, entity_key(reg.insuree), since, until, 1).unionByName(
        steps(reg.coverage.filter(F.col("effective_date").isNotNull()), F.col("person_id"),
              F.greatest(since, "effective_date"), F.least(until, F.date_add("expiry_date", 1)), 0))
    # Split by person once; the grouping and both windows keep that split.
    person = Window.partitionBy("person_id").orderBy("month")
    so_far = person.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (events.repartition("person_id").groupBy("person_id", "month")
              .agg(F.sum("rows").alias("rows"), F.sum("covers").alias("covers"))
              .select("person_id", "month", (F.sum("rows").over(so_far) > 0).alias("in"),
                      (F.sum("covers").over(so_far) > 0).alias("covered"))
              .select("person_id", "month", F.col("in").cast("int").alias("registered"),
                      (F.col("in") & F.col("covered")).cast("int").alias("insured")))
    moves = states.select("person_id", "month", *[(F.col(c) - F.lag(c, 1, 0).over(person)).alias(c)
                                                  for c in ("registered", "insured")])
    homes = with_places(reg.insuree, reg).select(F.col("id").alias("_home"), F.col("place_village_id").alias("village"))
    by_village = (moves.filter("registered <> 0 OR insured <> 0").join(homes, F.col("person_id") == F.col("_home"), "left")
                  .groupBy("village", "month").agg(F.sum("registered").alias("registered"), F.sum("insured").alias("insured")))
    everywhere = F.array_append(F.array_compact(F.array("village", "ward_id", "district_id", "region_id")),
                                F.lit(None).cast("bigint"))
    area = Window.partitionBy("area_id").orderBy("month")
    total = area.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (by_village.join(registry_paths(reg), F.col("village") == F.col("village_id"), "left")
              .select(F.explode(everywhere).alias("area_id"), "month", "registered", "insured")
              .groupBy("area_id", "month").agg(F.sum("registered").alias("registered"), F.sum("insured").alias("insured"))
              .select("area_id", "month", F.coalesce(F.lead("month").over(area), F.lit(after)).alias("next"),
                      F.sum("registered").over(total).alias("registered"), F.sum("insured").over(total).alias("insured"))
              .filter((F.col("registered") > 0) & (F.col("month") < F.col("next"))))
    months = F.sequence("month", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))
    return levels.select("area_id", F.explode(months).alias("month"), "registered", "insured",
                         (F.col("insured") / F.col("registered")).alias("share"))


def pseudonym(key: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ``key``, keyed with the hash of ``secret``, in hex."""
    block = hashlib.sha256(secret).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, key.cast("string").cast("binary")), 256))), 256)


def research_extract(reg: Registry, as_of: dt.date, secret: bytes, smallest_group: int = 10) -> DataFrame:
    """Current people by region, gender, decade of birth and whether they are insured, without identities.

    People who share region, gender and decade with fewer than ``smallest_group`` others,
    themselves included, lose the decade; those still in too small a group are left out.
    The same ``secret`` gives a person the same ``person_key`` in every extract.  It is
    part of the query's plan, so keep plans and event logs as safe as the registry.
    Rows are in order of the pseudonym, so that their order tells nothing either.
    """
    regions = registry_paths(reg).select(F.col("village_id").alias("_village"), "region_id")
    decade = (F.floor(F.year("dob") / 10) * 10).cast("int")
    people = (with_places(current(reg.insuree), reg).join(regions, F.col("place_village_id") == F.col("_village"), "left")
              .select("id", "region_id", "gender", decade.alias("birth_decade")))
    group = ("region_id", "gender", "birth_decade")
    shown = F.when(F.col("people") >= smallest_group, F.col("birth_decade"))
    # One row per group, not per person.
    sizes = people.groupBy(*group).agg(F.count(F.lit(1)).alias("people")).withColumn("_shown", shown)
    regrouped = F.sum("people").over(Window.partitionBy("region_id", "gender", "_shown"))
    kept = cut_lineage(sizes.withColumn("_size", regrouped).filter(F.col("_size") >= smallest_group)
                       .select(*[F.col(c).alias(f"_{c}") for c in group], "_shown"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    insured = current(reg.coverage).filter(runs_across(F.lit(as_of))).select(F.col("person_id").alias("_covered")).distinct()
    return (people.join(small_side(kept), same[0] & same[1] & same[2])
            .join(insured, F.col("id") == F.col("_covered"), "left")
            .select(pseudonym(F.col("id"), secret).alias("person_key"), "region_id", "gender",
                    F.col("_shown").alias("birth_decade"), F.col("_covered").isNotNull().alias("insured"))
            .orderBy("person_key"))
