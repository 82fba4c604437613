from __future__ import annotations

import os
import uuid
from functools import cache
from pathlib import Path

import pytest

from tests.support.awkward import awkward_tables
from tests.support.tables import write_dataset
from tripflow.filesystem import Location
from tripflow.session import get_session
from tripflow.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight saving time zone to catch time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a path resolver for datasets: ``awkward``, ``empty``, or one in ``TEST_DATA_DIR``."""

    @cache
    def get_dataset_dir(name: str) -> str:
        builders = {"awkward": awkward_tables, "empty": dict}
        if name in builders:
            return write_dataset(tmp_path_factory.mktemp(name), builders[name]())
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(f"TEST_DATA_DIR does not name the folder that holds {name}")
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)

    return get_dataset_dir


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Create an empty folder with a space in its name to exercise path handling."""
    path = tmp_path / "trip data"
    path.mkdir()
    return Location(spark, str(path))


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse", f"test_{uuid.uuid4().hex}")
