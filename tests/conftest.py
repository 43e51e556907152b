from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chattally.sources.files import Folder
from chattally.sources.log import FileLog
from chattally.sources.store import Store
from chattally.streaming.runner import StreamRunner
from tests import awkward_data


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with a half-hour offset and daylight saving time.

    Results must not depend on the session time zone.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample datasets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(samples, tmp_path_factory) -> str:
    """Copy the smallest sample dataset, appending edge-case rows to every table."""
    return awkward_data.copy_with_edge_cases(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(samples, tmp_path_factory) -> str:
    return awkward_data.copy_schema_only(
        samples / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "tables"))


@pytest.fixture
def log(spark, tmp_path) -> FileLog:
    return FileLog(Folder(spark, str(tmp_path / "log")))


@pytest.fixture
def runner(spark, tmp_path) -> StreamRunner:
    return StreamRunner(Folder(spark, str(tmp_path / "progress")))
