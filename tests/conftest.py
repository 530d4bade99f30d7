"""Shared fixtures: the Spark session and the sample and edge-case datasets."""

import pytest

from pictopic.operators import relational
from pictopic.session import build_session
from tests import odd_data
from tests.helpers import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Each task gets two attempts, so that tests can make the first one fail.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests run in UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    odd_data.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, monkeypatch):
    """Return each dataset's directory. The edge-case run also salts hot keys and sets the broadcast threshold to 0."""
    if request.param == "sample":
        return get_sample_dir("sf0.001")
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    return request.getfixturevalue("odd_dir")
