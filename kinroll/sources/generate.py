"""Synthetic registry generator.

N households of one head and M more members of the same surname, in
current villages, with optional policies on current products and officers.
Every value is a hash of (seed, row key), so the same parameters give the
same rows on any cluster, and generation is spread over executors with
``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinroll.operators.versions import current
from kinroll.sources.registry import BROADCAST_MAX_ROWS, Registry

# Name syllables for generated people; any list works.
SYLLABLES = ("ka", "mo", "ri", "ta", "shi", "na", "bo", "lu", "ze", "vi", "go", "pa")


def _pick(seed: int, key: Column, salt: str, n: Column | int) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def _name(seed: int, key: Column, salt: str) -> Column:
    parts = [F.element_at(F.array(*[F.lit(s) for s in SYLLABLES]),
                          (_pick(seed, key, f"{salt}{i}", len(SYLLABLES)) + 1).cast("int")) for i in range(3)]
    return F.initcap(F.concat(*parts))


def _numbered(df: DataFrame, order: str) -> DataFrame:
    """Dense 0-based index ``_ix`` in ``order`` (a unique key), without a single-task window.

    Rows are range-partitioned on the key and numbered within each
    partition; each partition's offset is the size of the partitions before
    it, a table of one row per partition.
    """
    ranged = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("_ix", F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def _pick_join(df: DataFrame, numbered: DataFrame, size: int) -> DataFrame:
    """Join on the picked index; the dimension is broadcast only within the row bound."""
    side = F.broadcast(numbered) if size <= BROADCAST_MAX_ROWS else numbered
    return df.join(side, "_ix").drop("_ix")


def generate_registry(spark: SparkSession, reg: Registry, households: int, members: int,
                      with_policy: bool, seed: int, as_of: dt.date = dt.date(2025, 1, 1),
                      first_id: int = 10 ** 12) -> dict[str, DataFrame]:
    """Generated household, insuree and (optionally) family_policy tables."""
    villages = _numbered(current(reg.area).filter((F.col("type") == "V") & F.col("legacy_id").isNull())
                         .select(F.col("id").alias("village_id")), "village_id")
    n_villages = villages.count()
    fam = spark.range(households).withColumnRenamed("id", "k")
    fam = fam.withColumn("_ix", _pick(seed, F.col("k"), "village", n_villages))
    fam = _pick_join(fam, villages, n_villages)
    family_id = F.lit(first_id) + F.col("k")
    head_id = F.lit(first_id) + F.col("k") * (members + 1)
    stamp = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    surname = _name(seed, F.col("k"), "surname")
    household = fam.select(
        family_id.alias("id"), F.concat(F.lit("gen-household-"), family_id.cast("string")).alias("uuid"),
        head_id.alias("head_person_id"), F.col("village_id").alias("location_id"),
        (_pick(seed, F.col("k"), "poor", 2) == 1).alias("poverty"), surname.alias("_surname"), "k")
    people = household.select("k", F.col("id").alias("family_id"), "_surname", "location_id").withColumn(
        "m", F.explode(F.sequence(F.lit(0), F.lit(members))))
    pid = F.lit(first_id) + F.col("k") * (members + 1) + F.col("m")
    age_days = _pick(seed, pid, "age", 106 * 365)
    insuree = people.select(
        pid.alias("id"), F.concat(F.lit("gen-insuree-"), pid.cast("string")).alias("uuid"), "family_id",
        F.col("_surname").alias("last_name"), _name(seed, pid, "given").alias("other_names"),
        F.when(_pick(seed, pid, "gender", 2) == 0, "F").otherwise("M").alias("gender"),
        F.date_sub(F.lit(as_of), age_days.cast("int")).alias("dob"), (F.col("m") == 0).alias("head"),
        F.lit("AC").alias("status"), F.lit(True).alias("card_issued"), F.lit(-1).alias("audit_user_id"),
        stamp.alias("validity_from"))
    tables = {"household": household.drop("_surname", "k").withColumn("validity_from", stamp)
              .withColumn("audit_user_id", F.lit(-1)),
              "insuree": insuree}
    if with_policy:
        products = _numbered(current(reg.product_plan).select(F.col("id").alias("product_id")), "product_id")
        officers = _numbered(current(reg.enrollment_officer).filter(F.col("legacy_id").isNull())
                             .select(F.col("id").alias("officer_id")), "officer_id")
        n_products, n_officers = products.count(), officers.count()
        pol = _pick_join(fam.select("k").withColumn("_ix", _pick(seed, F.col("k"), "product", n_products)),
                         products, n_products)
        pol = _pick_join(pol.withColumn("_ix", _pick(seed, F.col("k"), "officer", n_officers)),
                         officers, n_officers)
        tables["family_policy"] = pol.select(
            family_id.alias("id"), F.concat(F.lit("gen-policy-"), family_id.cast("string")).alias("uuid"),
            family_id.alias("family_id"), "product_id", "officer_id", F.lit(2).alias("status"),
            F.lit(as_of).alias("enroll_date"), F.lit(as_of).alias("start_date"),
            F.date_add(F.lit(as_of), 365).alias("expiry_date"), stamp.alias("validity_from"))
    return tables
