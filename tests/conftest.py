"""Shared fixtures for the Spark session and source tables."""

import pytest

from backsight.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            # Tests read row counts from stage metrics, and above this limit Spark evicts even recent stages.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
