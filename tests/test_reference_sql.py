"""Every job that has reference SQL returns exactly the rows DuckDB computes
from the same tables (as multisets, over the job's columns): on the sf0.01
registry, and on the small dirty copy with NULLs, repeated rows and repeated
keys."""

from __future__ import annotations

import os

import pytest

from kinroll import jobs
from kinroll.sql import reference_sql
from kinroll.sql.compare import compare

REFERENCE = reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, mid_dir, name):
    problems = compare(getattr(jobs, name)(spark, mid_dir), REFERENCE[name], mid_dir)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql_on_dirty_copy(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    problems = compare(getattr(jobs, name)(spark, odd), REFERENCE[name], odd)
    assert not problems, problems
