"""Search hooks: caller-registered predicates added to the person, household
and coverage searches.

A hook is called with the DataFrame being searched, the caller's argument and
the user's districts.  It returns a predicate, which the search ANDs with its
own conditions, or None to decline.  The coverage search refuses to run when
an argument is given and every hook declines.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name of the offline flag in each searchable table.
OFFLINE_COLUMNS = ("offline", "is_offline")


def offline_hook(df: DataFrame, argument: Any, districts: Iterable[int] | None) -> Column | None:
    """Rows whose offline flag equals ``argument["offline"]``; NULL counts as online.

    Declines when the argument names no offline value or the table has no
    offline flag.
    """
    if not isinstance(argument, Mapping) or "offline" not in argument:
        return None
    column = next((c for c in OFFLINE_COLUMNS if c in df.columns), None)
    if column is None:
        return None
    return F.coalesce(F.col(column), F.lit(False)) == F.lit(bool(argument["offline"]))


def audit_user_hook(df: DataFrame, argument: Any, districts: Iterable[int] | None) -> Column | None:
    """Rows last written by ``argument["audit_user_id"]``; declines without one."""
    if not isinstance(argument, Mapping) or argument.get("audit_user_id") is None:
        return None
    if "audit_user_id" not in df.columns:
        return None
    return F.col("audit_user_id") == F.lit(int(argument["audit_user_id"]))
