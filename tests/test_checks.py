"""Identifier check digits, number audits and ages, on literal vectors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kinroll.functions import dates


def _codes(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def numbers_of(length, modulus):
    """A number with the right check digit, and one with the next digit instead."""
    payload = int("8" * (length - 1))
    check = payload % modulus
    return f"{payload}{check}", f"{payload}{(check + 1) % 10}"


def test_leap_day_birthday_turns_over_on_first_of_march(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (None,)], "dob date")
    on = [df.select(dates.completed_years(F.col("dob"), day)).collect() for day in
          (dt.date(2018, 2, 28), dt.date(2018, 3, 1))]
    assert [r[0] for r in on[0]] == [17, None]
    assert [r[0] for r in on[1]] == [18, None]


def test_officer_status_on_the_day(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 0),), (dt.datetime(2025, 1, 2),), (None,)],
                               "works_to timestamp_ntz")
    got = [r[0] for r in df.select(dates.officer_status(F.col("works_to"), dt.date(2025, 1, 1))).collect()]
    assert got == ["N", "A", "A"]
