"""Compare a Spark job with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

from kinroll.sources import schemas


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every registry table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in schemas.TABLES:
        file = Path(folder) / f"{name}.parquet"
        if file.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def compare(df: DataFrame, sql: str, folder: str) -> list[str]:
    """Differences between the job's rows and the reference rows (empty when equal).

    Rows are compared as multisets over the job's column names.
    """
    columns, expected = duckdb_rows(sql, folder)
    problems = []
    if [c.lower() for c in columns] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: job {df.columns} vs reference {columns}")
        return problems
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        problems.append(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                        f"unexpected {extra}; missing {missing}")
    return problems
