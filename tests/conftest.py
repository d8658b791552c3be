"""Shared Spark session and data set fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_data_set
from tests.support import TABLES, write_table
from weirline.operators.slices import MIN_SLICE_ROWS_SETTING
from weirline.session import build_session
from weirline.storage import SHARED_FOLDER_SETTING, Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that slices even tiny keys. Its unusual time zone exposes time zone dependence."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        SHARED_FOLDER_SETTING: str(temp_dir / "shared"),
        MIN_SLICE_ROWS_SETTING: "5",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("weirline tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest shared data set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a data set with ties, boundary values, hot keys and malformed input."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_data_set(folder)
    return str(folder)


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    """Path to a data set whose tables are all empty."""
    folder = tmp_path_factory.mktemp("no_rows")
    for table in TABLES:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture
def output(tmp_path) -> str:
    """Path to an output folder that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def folder(spark, output) -> Folder:
    """The output path wrapped in a ``Folder``."""
    return Folder(spark, output)
