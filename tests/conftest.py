"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 landing folders.
"""

from __future__ import annotations

import os

import pytest

from showlake.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("local[8]", "showlake-tests", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest landing folder."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small landing folder full of nulls, repeated rows and repeated keys."""
    return data_dir("odd")


@pytest.fixture(scope="session")
def golden(spark, tmp_path_factory):
    """The golden fixture as a landing folder."""
    from tests.fixtures import documents, write_landing

    return write_landing(spark, str(tmp_path_factory.mktemp("golden")), documents())


@pytest.fixture(scope="session")
def golden_docs(spark, golden):
    from showlake.plans.history import Documents

    return Documents.load(spark, golden)
