"""Typed scans of the registry tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinroll.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


class Registry:
    """The registry tables, as lazy DataFrames over Parquet.

    Tables are opened on first use, so a job pays only for the scans it
    needs.  ``with_tables`` returns a registry with some tables replaced,
    e.g. by the output of a change job.
    """

    TABLE_NAMES = tuple(schemas.TABLES)

    def __init__(self, spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]]):
        self.spark = spark
        self._loaders = dict(loaders)
        self._opened: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self._loaders:
                raise KeyError(f"registry has no table {name!r}")
            self._opened[name] = self._loaders[name]()
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._loaders:
            raise AttributeError(name)
        return self.table(name)

    def derived(self, key: str, build: Callable[["Registry"], DataFrame]) -> DataFrame:
        """A DataFrame derived from the tables, built once per registry."""
        cache_key = f"derived:{key}"
        if cache_key not in self._opened:
            self._opened[cache_key] = build(self)
        return self._opened[cache_key]

    def small(self, name: str) -> bool:
        """Whether table ``name`` may be broadcast: a fixed-size dimension that
        the row check confirms is within ``BROADCAST_MAX_ROWS``.  Checked once
        per registry."""
        if name not in self._small:
            self._small[name] = (name in schemas.FIXED_SIZE_TABLES
                                 and fits_broadcast(self.table(name)))
        return self._small[name]

    def with_tables(self, **tables: DataFrame) -> "Registry":
        loaders = dict(self._loaders)
        for name, df in tables.items():
            loaders[name] = (lambda frame: (lambda: frame))(df)
        fresh = Registry(self.spark, loaders)
        kept = {k: v for k, v in self._opened.items()
                if k not in tables and not (k.startswith("derived:") and "area" in tables)}
        fresh._opened.update(kept)
        fresh._opened.update(tables)
        fresh._small.update({k: v for k, v in self._small.items() if k not in tables})
        return fresh


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # Parquet files written without the NTZ annotation still hold naive values.
    if isinstance(declared, T.TimestampNTZType) and isinstance(stored, T.TimestampType):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(declared.elementType, stored.elementType)
    return False


def check_schema(name: str, declared: T.StructType, stored: T.StructType) -> None:
    """Fail when a declared column is missing or stored with another type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"{field.name} missing")
        elif not _compatible(field.dataType, stored_types[field.name]):
            problems.append(f"{field.name}: stored {stored_types[field.name].simpleString()},"
                            f" declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, verify: bool = True) -> DataFrame:
    """Scan ``path/name.parquet`` with its declared schema.

    With ``verify`` the file footer (metadata only) is compared with the
    declared schema first, so a mismatch fails before any data is read.
    """
    declared = schemas.TABLES[name]
    location = f"{path.rstrip('/')}/{name}.parquet"
    if verify:
        check_schema(name, declared, spark.read.parquet(location).schema)
    return spark.read.schema(declared).parquet(location)


def load_registry(spark: SparkSession, path: str, verify: bool = False) -> Registry:
    """All registry tables under ``path``, one ``<table>.parquet`` each."""
    loaders = {name: (lambda n: (lambda: read_table(spark, path, n, verify)))(name)
               for name in schemas.TABLES}
    return Registry(spark, loaders)


# Row bound under which a dimension is shipped whole to every executor.  The
# fixed-size tables hold a few thousand rows; the bound stops a hint from
# broadcasting a table that has outgrown that, whose join then shuffles.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends its count only."""
    return df.count() <= max_rows


def dimension(reg: Registry, name: str, df: DataFrame | None = None) -> DataFrame:
    """Table ``name`` (or ``df`` derived from it), hinted for broadcast only when
    it is a fixed-size dimension within the checked row bound."""
    frame = reg.table(name) if df is None else df
    return F.broadcast(frame) if reg.small(name) else frame
