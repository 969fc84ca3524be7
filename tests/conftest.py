"""Fixtures for the Spark session, the sample tables, and switching between small-data and large-scale plans."""

import os

import pytest

from hearthline import settings
from hearthline.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import configured, write_tables

# Thresholds low enough that a few hundred rows trigger the query plans intended for billions.
TINY_LIMITS = {
    settings.MAX_GROUP_ROWS: "20",
    settings.HOT_KEY_ROWS: "20",
    settings.MAX_BROADCAST_BYTES: "0",
    "spark.sql.files.openCostInBytes": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hearthline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return a function that maps a scale factor, such as ``"0.01"``, to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale_factor: f"{os.environ['TEST_DATA_DIR']}/sf{scale_factor}"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_limits(spark):
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["short plan", "spread-out plan"])
def either_plan(request, spark):
    with configured(spark, TINY_LIMITS if request.param == "spread-out plan" else {}):
        yield
