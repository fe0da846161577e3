"""Load raw registry files into typed, normalised tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinroll.operators.locations import clean_village
from kinroll.sources import schemas
from kinroll.sources.registry import read_table


def normalise(name: str, df: DataFrame) -> DataFrame:
    """Lower-case uuid columns; on people, village 0 becomes NULL and a missing status AC."""
    replaced = {c: F.lower(F.col(c)) for c in df.columns if c == "uuid" or c.endswith("_uuid")}
    if name == "change_request":
        replaced["target_uuids"] = F.transform("target_uuids", lambda u: F.lower(u))
    if name == "insuree":
        replaced["current_village_id"] = clean_village(F.col("current_village_id"))
        replaced["status"] = F.coalesce(F.col("status"), F.lit("AC"))
    return df.withColumns(replaced) if replaced else df


def registry_load(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read every table with its declared schema, normalise it and write it to ``target``.

    A table whose stored schema does not match the declaration fails the
    load before anything is written.  No row is dropped or merged.  Returns
    one summary row per table, counted from the written files.
    """
    tables = {name: read_table(spark, source, name, verify=True) for name in schemas.TABLES}
    for name, df in tables.items():
        normalise(name, df).write.mode("errorifexists").parquet(f"{target}/{name}")
    summary = None
    for name, df in tables.items():
        written = spark.read.schema(schemas.TABLES[name]).parquet(f"{target}/{name}")
        has_validity = "validity_to" in df.columns
        read_counts = df.agg(F.count(F.lit(1)).alias("rows_read"))
        written_counts = written.agg(
            F.count(F.lit(1)).alias("rows_written"),
            (F.count(F.when(F.col("validity_to").isNull(), True)) if has_validity
             else F.count(F.lit(1))).alias("current_rows"))
        row = read_counts.crossJoin(written_counts).select(
            F.lit(name.lower()).alias("table_name"), "rows_read", "rows_written", "current_rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary
