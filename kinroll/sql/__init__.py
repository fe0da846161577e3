"""DuckDB reference SQL for the jobs, one ``<job>.sql`` file each.

Each file states a job's result over the registry tables registered as
views under their own names.  Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__name__)
    return {entry.name.removesuffix(".sql"): entry.read_text()
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
