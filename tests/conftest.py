"""Shared fixtures: one local Spark session for the whole run, and the folder
of registry tables named by TEST_DATA_DIR (it holds sf0.001, sf0.01 and
sf0.1)."""

from __future__ import annotations

import os
import tempfile

import pytest

from kinroll.session import build_session, ensure_checkpoint_root


# The tables are small and the plans many: compiling them would take longer than running them.
INTERPRETED = {"spark.sql.codegen.wholeStage": "false", "spark.sql.codegen.factoryMode": "NO_CODEGEN",
               "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "kinroll-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g", **INTERPRETED})
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their checkpoint folder; on a cluster the setting comes from
    # the cluster and is left alone.
    ensure_checkpoint_root(session, tempfile.mkdtemp(prefix="kinroll-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
