"""Shared fixtures: one local Spark session, and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from support import duck_over, odd_dir, sf_dir


@pytest.fixture(scope="session")
def spark():
    from ratewise.session import build_session
    folder = tempfile.mkdtemp(prefix="ratewise-test-")
    session = build_session("local[4]", app_name="ratewise-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(folder, "checkpoints"),
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    return duck_over(sf_dir())


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(odd_dir())
