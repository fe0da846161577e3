"""Versioned rows: live, soft-deleted and history copies in one table.

A live row has ``legacy_id`` NULL; it is current while ``validity_to`` is NULL
and soft-deleted once it is set.  A history copy has ``legacy_id`` = the id of
the live row it copies.  The entity key is ``coalesce(legacy_id, id)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current(df: DataFrame) -> DataFrame:
    """Rows that are valid now: ``validity_to IS NULL``."""
    return df.filter(F.col("validity_to").isNull())


def live(df: DataFrame) -> DataFrame:
    """Live rows (current or soft-deleted), history copies excluded."""
    return df.filter(F.col("legacy_id").isNull())


def entity_key(df: DataFrame) -> Column:
    return F.coalesce(df["legacy_id"], df["id"])


def valid_rows(df: DataFrame, at: dt.datetime | None = None,
               show_history: bool = False) -> DataFrame:
    """Current rows; rows valid at instant ``at``; or every version."""
    if show_history:
        return df
    if at is None:
        return current(df)
    at_col = F.lit(at).cast("timestamp_ntz")
    return df.filter((F.col("validity_from") <= at_col)
                     & (F.col("validity_to").isNull() | (F.col("validity_to") > at_col)))


def valid_on(day: Column) -> Column:
    """Rows valid at the end of ``day``: begun on it or before, and not closed by then."""
    return (F.to_date("validity_from") <= day) & (F.col("validity_to").isNull() | (F.to_date("validity_to") > day))


def rows_valid_at(insuree: DataFrame, at: dt.datetime) -> DataFrame:
    """Point-in-time view of people, with the entity key of each row."""
    return (valid_rows(insuree, at=at)
            .select("id", entity_key(insuree).alias("entity_id"), "validity_from", "validity_to"))


def version_overlaps(df: DataFrame) -> DataFrame:
    """Entities whose versions overlap in time, with the number of overlapping pairs.

    Each row is valid over [validity_from, validity_to), open-ended when
    validity_to is NULL.  Pairs are counted with a sweep over start and end
    events per entity instead of a self-join, so an entity with many versions
    costs a sort, not the square of its size: when an interval starts, every
    interval already open (started earlier, or at the same instant but sorted
    first) overlaps it.  Ends sort before starts at the same instant because
    the intervals are half-open.  Empty intervals overlap nothing.
    """
    rows = df.select(entity_key(df).alias("entity_id"), "id", "validity_from", "validity_to")
    versions = rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias("versions"))
    non_empty = rows.filter(F.col("validity_from").isNotNull()
                            & (F.col("validity_to").isNull()
                               | (F.col("validity_to") > F.col("validity_from"))))
    starts = non_empty.select("entity_id", F.col("validity_from").alias("t"),
                              F.lit(1).alias("kind"), F.lit(1).alias("delta"), "id")
    ends = (non_empty.filter(F.col("validity_to").isNotNull())
            .select("entity_id", F.col("validity_to").alias("t"),
                    F.lit(0).alias("kind"), F.lit(-1).alias("delta"), "id"))
    sweep = Window.partitionBy("entity_id").orderBy("t", "kind", "id").rowsBetween(
        Window.unboundedPreceding, -1)
    open_before = (starts.unionByName(ends)
                   .withColumn("open", F.coalesce(F.sum("delta").over(sweep), F.lit(0)))
                   .filter(F.col("kind") == 1))
    pairs = (open_before.groupBy("entity_id")
             .agg(F.sum("open").cast("bigint").alias("overlapping_pairs"))
             .filter(F.col("overlapping_pairs") > 0))
    return pairs.join(versions, "entity_id").select("entity_id", "versions", "overlapping_pairs")


# Columns that are bookkeeping of the versioning itself, not facts about the
# entity; a timeline does not report them as changes.
VERSION_COLUMNS = ("id", "uuid", "audit_user_id", "validity_from", "validity_to", "legacy_id")


def version_timeline(df: DataFrame, tracked: Sequence[str] | None = None) -> DataFrame:
    """Every version of every entity in order, with the columns that changed.

    Versions of an entity are ordered by ``validity_from``; at the same
    instant history copies come before the live row, then lower ids first.
    ``changed`` names, in table order, the ``tracked`` columns (by default
    every column that is not version bookkeeping) whose value differs from
    the previous version, NULL-safely; it is empty for the first version.
    An entity's versions are one per edit of that entity, so the window per
    entity stays small however large the table grows.
    """
    columns = list(tracked) if tracked is not None else [c for c in df.columns if c not in VERSION_COLUMNS]
    order = Window.partitionBy("entity_id").orderBy(
        "validity_from", F.col("legacy_id").isNull(), "id")
    rows = df.select(entity_key(df).alias("entity_id"), "id", "legacy_id", "validity_from",
                     "validity_to", *columns)
    flags = [F.when(F.lag(F.col(c)).over(order).eqNullSafe(F.col(c)), F.lit(None))
             .otherwise(F.lit(c)) for c in columns]
    first = F.row_number().over(order) == 1
    changed = F.when(first, F.array().cast("array<string>")).otherwise(
        F.filter(F.array(*flags), lambda name: name.isNotNull()))
    return rows.select("entity_id", "id", F.row_number().over(order).alias("version"),
                       "validity_from", "validity_to", F.col("legacy_id").isNotNull().alias("is_history"),
                       changed.alias("changed"))


def version_delta(df: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Entities whose state differs between two instants, with the later state.

    ``change`` is added, removed or changed; ``version`` is the full row valid at
    ``after`` (NULL when removed).  Of several rows valid at one instant, the one that
    began last counts, then the greatest id.  Both states come from one aggregation.
    """
    def valid(at: dt.datetime) -> Column:
        end = F.col("validity_to")
        return (F.col("validity_from") <= F.lit(at).cast("timestamp_ntz")) & (
            end.isNull() | (end > F.lit(at).cast("timestamp_ntz")))

    def state(row: str) -> Column:
        return F.struct(*[F.col(f"{row}.{c}") for c in df.columns if c not in VERSION_COLUMNS])

    order, row = F.struct("validity_from", "id"), F.struct(*df.columns)
    both = (df.filter(valid(before) | valid(after)).groupBy(entity_key(df).alias("entity_id"))
            .agg(F.max_by(row, F.when(valid(before), order)).alias("old"),
                 F.max_by(row, F.when(valid(after), order)).alias("version")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("version").isNull(), "removed")
              .when(~state("old").eqNullSafe(state("version")), "changed"))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "entity_id", "change", "version")
