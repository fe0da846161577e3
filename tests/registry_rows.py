"""Build a small registry from hand-written rows for the rule tests.

Every row is a dict naming only the columns a test cares about; the rest are
NULL.  Tables not given are empty.  The names and numbers are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from kinroll.sources import schemas
from kinroll.sources.registry import Registry

T0 = dt.datetime(2020, 1, 1)


def frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = schemas.TABLES[name]
    filled = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(filled, schema).coalesce(1)


def make_registry(spark: SparkSession, **tables: list[dict]) -> Registry:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in schemas.TABLES}
    return Registry(spark, {name: (lambda df: (lambda: df))(df) for name, df in frames.items()})


def hierarchy(closed_village: int | None = None) -> list[dict]:
    """Region 1 > district 10 > ward 100 > villages 1000 and 1001, all current,
    and region 2 > district 20 > ward 200 > village 2000."""
    nodes = [(1, "R", None), (10, "D", 1), (100, "W", 10), (1000, "V", 100), (1001, "V", 100),
             (2, "R", None), (20, "D", 2), (200, "W", 20), (2000, "V", 200)]
    return [{"id": i, "uuid": f"area-{i}", "code": f"L{i}", "name": f"Place {i}", "type": t,
             "parent_id": p, "validity_from": T0,
             "validity_to": T0 if i == closed_village else None} for i, t, p in nodes]
