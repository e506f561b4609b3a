import pytest

from tallyfield.modelling.table import derive_model_rows
from tallyfield.operators import joins
from tallyfield.session import build_session
from tests.support import get_data_folder, settings


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def source():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def model_rows(spark, source):
    return derive_model_rows(spark, source)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: many range partitions, and salted joins instead of broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    large_data_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the small-data and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
