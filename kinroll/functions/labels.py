"""Readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Policy status codes and their labels.
POLICY_STATUS_LABELS = {1: "Idle", 2: "Active", 4: "Suspended", 8: "Expired"}
NO_OFFICER_LABEL = "No officer"
DUPLICATE_LABEL = "Duplicated"


def policy_status_label(status: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for code, label in POLICY_STATUS_LABELS.items():
        expr = expr.when(status == code, F.lit(label))
    return expr


def person_label(chf_id: Column, last_name: Column, other_names: Column) -> Column:
    """Number and names joined by single spaces, NULL parts skipped."""
    return F.concat_ws(" ", chf_id, last_name, other_names)


def name_label(last_name: Column, other_names: Column) -> Column:
    return F.concat(other_names, F.lit(" "), last_name)


def officer_label(code: Column, last_name: Column, other_names: Column) -> Column:
    return F.when(code.isNull() & last_name.isNull() & other_names.isNull(),
                  F.lit(NO_OFFICER_LABEL)).otherwise(
        F.concat(last_name, F.lit(" "), other_names, F.lit(" ("), code, F.lit(")")))


def day_month_year(d: Column) -> Column:
    return F.date_format(d, "dd/MM/yyyy")


def year_month_day(d: Column) -> Column:
    return F.date_format(d, "yyyy/MM/dd")
