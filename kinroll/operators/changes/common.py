"""Shared steps of the change jobs: request parsing, keys and history copies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinroll.session import cut_lineage
from kinroll.sources.registry import BROADCAST_MAX_ROWS, Registry, fits_broadcast

# While a job runs, a person, household or photo that it creates carries a negative
# key derived from its request's seq, so that other new rows can refer to it.  New rows
# that nothing refers to (history copies and coverage) have no id yet.
# ``ChangeResult.changed`` then numbers both densely after the table's largest id.
KEY_BUCKETS = 1024

# What tells the rows without an id apart, so that a rerun numbers them alike.
UNNUMBERED_ORDER = {"insuree": ("uuid",), "household": ("uuid",), "insuree_photo": ("uuid",),
                    "coverage": ("person_id", "policy_id", "expiry_date")}

# The columns of each table that may hold the key of a row just created, and the
# table it belongs to.
KEY_COLUMNS = {
    "insuree": {"id": "insuree", "legacy_id": "insuree", "family_id": "household", "photo_id": "insuree_photo"},
    "household": {"id": "household", "legacy_id": "household", "head_person_id": "insuree"},
    "insuree_photo": {"id": "insuree_photo", "legacy_id": "insuree_photo", "person_id": "insuree"},
    "coverage": {"id": "coverage"},
    "policy_renewal": {"person_id": "insuree"},
}


# Set while a batch is applied that names few people and households: see ``few_named``.
_FEW_NAMED = ContextVar("few_named", default=False)


@dataclass
class ChangeResult:
    """Outcome rows, changed rows and rejected items of one change job.

    ``changes`` holds, per table, the rows the job writes: changed versions of
    existing rows (same id) and new rows (new ids).  They are usually a tiny
    part of the table, so a caller applying many jobs in a row can carry them
    forward instead of rewriting whole tables (see ``streaming.apply``).
    ``tables`` gives each changed table in full: the table of ``base`` with
    the changed rows put in by id.  ``entities`` names, where a job creates or
    updates people or households, the key that each accepted request got.
    """

    outcome: DataFrame
    changes: dict[str, DataFrame] = field(default_factory=dict)
    base: Registry | None = None
    rejects: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)
    entities: DataFrame | None = None
    _stored: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False, compare=False)
    _rows: dict[str, tuple] = field(default_factory=dict, init=False, repr=False, compare=False)
    _keys: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False, compare=False)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: replace_rows(self.base.table(name), self.changed(name)) for name in self.changes}

    def changed(self, name: str) -> DataFrame:
        """The changed rows of table ``name``, computed once and size-checked.

        They are materialised in the checkpoint folder, so every output
        reads them instead of recomputing the job, and broadcast when
        within the row bound, so putting them into the table never
        shuffles the table itself.  New rows have their final ids.
        """
        if name not in self._stored:
            rows, count = self._numbered(name)
            if rows is not self._materialised(name)[0]:
                rows = cut_lineage(rows)
            self._stored[name] = F.broadcast(rows) if count <= BROADCAST_MAX_ROWS else rows
        return self._stored[name]

    def write_changed(self, folders: dict[str, str], merge: Callable[[str, DataFrame], DataFrame]) -> None:
        """Write the changed rows of each table, as ``merge(name, rows)`` returns them, to its folder.

        The tables are independent of each other, so they are computed and written at the same time.
        """
        together(self._materialised, folders)
        # The new keys of one table appear in others.
        together(self._new_keys, [name for name in folders if self._materialised(name)[2]])
        together(lambda name: merge(name, self._numbered(name)[0]).write.mode("overwrite").parquet(folders[name]), folders)

    def _numbered(self, name: str) -> tuple[DataFrame, int]:
        """The changed rows of table ``name`` with their final ids, and their number."""
        rows, count, created, unnumbered = self._materialised(name)
        if unnumbered:
            after = max_id(self.base.table(name)) + F.lit(created)
            copies = densely_numbered(rows.filter(F.col("id").isNull()), UNNUMBERED_ORDER[name], after)
            rows = rows.filter(F.col("id").isNotNull()).unionByName(
                copies.withColumn("id", F.col("_number")).select(*rows.columns))
        for column, table in KEY_COLUMNS[name].items():
            if table in self.changes and self._materialised(table)[2]:
                keys = self._new_keys(table)
                rows = (rows.join(keys, F.col(column) == F.col("_provisional"), "left")
                        .withColumn(column, F.coalesce("_final", column)).drop("_provisional", "_final"))
        return rows, count

    def _materialised(self, name: str) -> tuple[DataFrame, int, int, int]:
        """The job's rows of table ``name``, their number, and how many of them have a
        provisional id and none."""
        if name not in self._rows:
            rows = cut_lineage(self.changes[name])
            self._rows[name] = rows, *rows.agg(F.count(F.lit(1)), F.count_if(F.col("id") < 0),
                                               F.count_if(F.col("id").isNull())).first()
        return self._rows[name]

    def _new_keys(self, name: str) -> DataFrame:
        if name not in self._keys:
            rows, _, created, _ = self._materialised(name)
            keys = densely_numbered(rows.filter(F.col("id") < 0).select("id"), ("id",), max_id(self.base.table(name)))
            keys = keys.select(F.col("id").alias("_provisional"), F.col("_number").alias("_final"))
            self._keys[name] = F.broadcast(keys) if created <= BROADCAST_MAX_ROWS else keys
        return self._keys[name]

    def write(self, root: str, mode: str = "errorifexists") -> None:
        """Write every table under ``root``; ``root`` must be a new folder."""
        self.outcome.write.mode(mode).parquet(f"{root}/outcome")
        if self.rejects is not None:
            self.rejects.write.mode(mode).parquet(f"{root}/rejects")
        for name, df in {**self.tables, **self.extra}.items():
            df.write.mode(mode).parquet(f"{root}/{name}")


def as_timestamp(as_of: dt.date | dt.datetime) -> Column:
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of).cast("timestamp_ntz")
    return F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")


def as_date(as_of: dt.date | dt.datetime) -> Column:
    return F.lit(as_of.date() if isinstance(as_of, dt.datetime) else as_of)


def distinct_requests(feed: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind, replays (rows equal in request_id) collapsed."""
    return feed.filter(F.col("kind") == kind).dropDuplicates(["request_id"])


def payload_field(name: str, type_name: str = "string") -> Column:
    """A top-level payload field; NULL when the payload is not valid JSON or the
    value does not convert."""
    return F.try_variant_get(F.try_parse_json(F.col("payload")), f"$['{name}']", type_name)


def payload_is_object() -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(F.col("payload"))).startswith("OBJECT"),
                      F.lit(False))


def max_id(df: DataFrame) -> Column:
    """Largest id of a table as a scalar subquery (no driver round trip)."""
    return F.coalesce(df.select(F.max("id")).scalar(), F.lit(0))


def created_id(seq: Column) -> Column:
    """The provisional key of the one row that the request ``seq`` creates in a table."""
    return (-(seq + F.lit(1))).cast("bigint")


def densely_numbered(rows: DataFrame, order: tuple[str, ...], after: Column) -> DataFrame:
    """``rows`` with ``_number``: the numbers that follow ``after``.

    Rows are numbered within buckets of a hash, and each bucket starts where the one
    before it ends.  So no task sees all rows, and a rerun gives the same numbers.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(KEY_BUCKETS)))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")).select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return bucketed.withColumn("_local", local).join(F.broadcast(starts), "_bucket").withColumn(
        "_number", (after + F.col("_start") + F.col("_local")).cast("bigint")).drop("_bucket", "_local", "_start")


def derived_uuid(*parts: Column | str) -> Column:
    """A uuid-shaped key from a hash of the request and the row's role."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    h = F.sha2(F.concat_ws("/", *cols), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def history_copies(rows: DataFrame, columns: list[str], as_of: dt.date | dt.datetime,
                   new_uuid: Column) -> DataFrame:
    """Copies of ``rows`` closed at ``as_of`` and pointing at the live row.

    ``rows`` carries the table's columns (the state being preserved) plus
    whatever ``new_uuid`` refers to.  The copies get their ids later.
    """
    replaced = {"id": F.lit(None).cast("bigint").alias("id"), "legacy_id": F.col("id").alias("legacy_id"),
                "validity_to": as_timestamp(as_of).alias("validity_to"), "uuid": new_uuid.alias("uuid")}
    return rows.select(*[replaced.get(c, F.col(c)) for c in columns])


def together(action: Callable, items: Iterable) -> None:
    """``action`` on each of ``items`` at the same time: small queries mostly wait for their planning."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        list(pool.map(action, items))


@contextmanager
def few_named(few: bool) -> Iterator[None]:
    """Within it, what is looked up for a batch counts as small without a row check for each part.

    To be entered for batches that name, with the members of their households, far fewer
    people and households than the row bound: each check runs a query of its own.
    """
    token = _FEW_NAMED.set(few)
    try:
        yield
    finally:
        _FEW_NAMED.reset(token)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` hinted for broadcast when it is within the row bound."""
    return F.broadcast(df) if _FEW_NAMED.get() or fits_broadcast(df) else df


def replace_rows(table: DataFrame, updated: DataFrame, key: str = "id") -> DataFrame:
    """``table`` with the rows of ``updated`` (same columns) replacing those with the same key."""
    untouched = table.join(updated.select(F.col(key).alias("_upd")), F.col(key) == F.col("_upd"),
                           "left_anti")
    return untouched.unionByName(updated.select(*table.columns))


def explode_targets(requests: DataFrame) -> DataFrame:
    """One row per (request, position, uuid) of ``target_uuids``."""
    return requests.select("*", F.posexplode(F.coalesce(F.col("target_uuids"),
                                                        F.array().cast("array<string>")))
                           .alias("pos", "uuid"))


def current_by_uuid(df: DataFrame, prefix: str, named: Column | None = None,
                    requests: DataFrame | None = None) -> DataFrame:
    """Current rows keyed by lower-cased uuid, columns prefixed.

    With ``named`` (a uuid column of ``requests``), only the rows the
    requests name are kept, through a semi join against the requests'
    uuids.  Within the row bound those are broadcast, so a batch of
    requests is looked up without shuffling the whole table.
    """
    cur = df.filter(F.col("validity_to").isNull())
    if named is not None:
        keys = small_side(requests.select(F.lower(named).alias("_named")).filter(F.col("_named").isNotNull()))
        cur = cur.join(keys, F.lower(F.col("uuid")) == F.col("_named"), "left_semi")
    return cur.select(F.lower("uuid").alias(f"{prefix}uuid_key"),
                      *[F.col(c).alias(f"{prefix}{c}") for c in cur.columns])
