"""Date expressions: ages and officer activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def completed_years(dob: Column, as_of: dt.date) -> Column:
    """Completed years on ``as_of``; NULL without a birth date.

    Year difference, less one when the (month, day) of ``as_of`` falls before
    the birthday's, so 29 February birthdays turn over on 1 March in common
    years.  ``months_between`` would be a day early there.
    """
    day = F.lit(as_of)
    before_birthday = (F.month(day) * 100 + F.dayofmonth(day)) < (F.month(dob) * 100 + F.dayofmonth(dob))
    return (F.year(day) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def officer_status(works_to: Column, as_of: dt.date) -> Column:
    """'N' when the officer stopped working on or before ``as_of``, else 'A'."""
    return F.when(F.to_date(works_to) <= F.lit(as_of), F.lit("N")).otherwise(F.lit("A"))


def months_before(as_of: dt.date, months: int) -> Column:
    return F.add_months(F.lit(as_of), -months)
