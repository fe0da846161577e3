"""Histories without overlaps: at any instant, one version of each entity."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinroll.operators.changes.common import derived_uuid, densely_numbered, max_id
from kinroll.operators.versions import entity_key
from kinroll.sources.registry import Registry

VERSIONED_TABLES = ("area", "enrollment_officer", "household", "insuree", "insuree_photo", "family_policy")
PERIODS = "table_name string, entity_id bigint, version_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
ENDLESS = 2 ** 63 - 1


def _periods_won(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Periods that each version wins, from versions sorted by entity, start and id.

    The version that started last wins while it lasts, so open versions form a stack.
    One that ends before a later one does can't win again and leaves it.
    """
    entity, now, stack, won = None, 0, [], []

    def advance(until: int) -> None:
        nonlocal now
        while stack and now < until:
            version, end = stack[-1]
            if end > now:
                stop = min(end, until)
                won.append((*entity, version, now, None if stop == ENDLESS else stop))
                now = stop
            if end <= now:
                stack.pop()

    def written() -> pa.RecordBatch:
        columns = list(zip(*won)) or [()] * 5
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
        won.clear()
        return pa.RecordBatch.from_arrays([*arrays[:3], *(a.cast(pa.timestamp("us")) for a in arrays[3:])],
                                          ["table_name", "entity_id", "version_id", "valid_from", "valid_to"])

    for batch in batches:
        names, entities, versions = (batch.column(i).to_pylist() for i in range(3))
        starts, ends = (batch.column(i).cast(pa.int64()).to_pylist() for i in (3, 4))
        for name, key, version, start, end in zip(names, entities, versions, starts, ends):
            if (name, key) != entity:
                advance(ENDLESS)
                stack.clear()
                entity = (name, key)
            advance(start)
            now, end = start, ENDLESS if end is None else end
            while stack and stack[-1][1] <= end:
                stack.pop()
            stack.append((version, end))
        yield written()
    advance(ENDLESS)
    yield written()


def repaired_periods(tables: dict[str, DataFrame]) -> DataFrame:
    """The periods in which each stored version is the valid one, per table and entity.

    A version claims the time from ``validity_from`` up to ``validity_to``.  Where several
    of an entity claim an instant, the one that started last wins, then the greatest id.
    A version may win several periods or none.  Entities are streamed in order through
    each task, which holds only the versions still open, however long a history is.
    """
    claims = None
    for name, table in tables.items():
        ends = F.col("validity_to")
        rows = table.filter(F.col("validity_from").isNotNull() & (ends.isNull() | (ends > F.col("validity_from")))).select(
            F.lit(name).alias("table_name"), entity_key(table).alias("entity_id"), "id", "validity_from", "validity_to")
        claims = rows if claims is None else claims.unionByName(rows)
    return (claims.repartition("table_name", "entity_id")
            .sortWithinPartitions("table_name", "entity_id", "validity_from", "id").mapInArrow(_periods_won, PERIODS))


def with_periods(table: DataFrame, periods: DataFrame) -> DataFrame:
    """``table`` with one row per period that a version wins, valid in just that period.

    A version's last period keeps its id; the earlier ones become history copies under
    new ids.  Versions that win no period are left out.
    """
    last = F.lead("valid_from").over(Window.partitionBy("version_id").orderBy("valid_from")).isNull()
    won = periods.select("version_id", "valid_from", "valid_to", last.alias("_last"))
    rows = (table.join(won, F.col("id") == F.col("version_id"))
            .withColumns({"validity_from": F.col("valid_from"), "validity_to": F.col("valid_to")}))
    earlier = densely_numbered(rows.filter(~F.col("_last")), ("id", "validity_from"), max_id(table)).withColumns({
        "legacy_id": F.coalesce("legacy_id", "id"), "id": F.col("_number"),
        "uuid": derived_uuid(F.col("uuid"), F.col("validity_from").cast("string"))})
    return rows.filter("_last").select(*table.columns).unionByName(earlier.select(*table.columns))


def versioned_tables(reg: Registry) -> dict[str, DataFrame]:
    return {name: reg.table(name) for name in VERSIONED_TABLES}
