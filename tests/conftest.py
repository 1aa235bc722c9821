from __future__ import annotations

import os
from pathlib import Path

import pytest

from gaugeflow.session import MIN_SLICE_ROWS, build_session
from tests.odd_rows import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that slices even small keys, as a cluster would slice large ones."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "20",
        MIN_SLICE_ROWS: "3",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tables_root() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest tables with hand-written edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(tables_root / "sf0.001", tables_dir)
    return str(tables_dir)
