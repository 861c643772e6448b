import os
from pathlib import Path

import pytest

from pagekeep.session import build_session
from tests import odd_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session that uses a time zone with daylight saving and retries failed tasks once."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def delivered() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["odd", "delivered"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)
