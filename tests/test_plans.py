"""Physical plans of the main jobs: no Python UDF, no Cartesian product or
nested-loop join, filters pushed into the Parquet scans and columns pruned."""

from __future__ import annotations

import datetime as dt

import pytest

from kinroll import jobs

MAIN_JOBS = ["missing_photos_report", "enrolled_families_report", "family_overview_report",
             "pending_enrollment_report", "photos_due_at_renewal", "search_persons", "search_families",
             "search_coverage", "number_validity_audit", "household_coverage_summary", "orphan_references",
             "person_profiles", "capacity_warnings", "duplicate_submissions", "version_overlaps"]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_plan_has_no_python_or_cartesian_steps(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [word for word in FORBIDDEN if word in plan], plan


def test_person_search_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = _plan(jobs.search_persons(spark, small_dir))
    scans = [line for line in plan.splitlines() if "insuree.parquet" in line and "FileScan" in line]
    assert scans
    first = scans[0]
    assert "IsNull(validity_to)" in first
    read_schema = first.split("ReadSchema: ")[1]
    assert "json_ext" not in read_schema and "geolocation" not in read_schema


def _shuffled_scans(plan: str, table: str) -> list[str]:
    """Scans of ``table`` whose rows meet an Exchange before any join.

    A scan that first meets a (broadcast) join has already been cut down to
    the rows that join keeps; shuffling those afterwards is cheap.
    """
    stack: list[tuple[int, str]] = []
    found = []
    for line in plan.splitlines():
        marker = line.find("+- ")
        depth = marker if marker >= 0 else len(line) - len(line.lstrip())
        text = line[marker + 3:] if marker >= 0 else line.strip()
        while stack and stack[-1][0] >= depth:
            stack.pop()
        if "FileScan" in text and f"{table}.parquet" in text:
            for _, node in reversed(stack):
                if node.startswith("Exchange"):
                    found.append(text[:120])
                    break
                if "Join" in node:
                    break
        stack.append((depth, text))
    return found
