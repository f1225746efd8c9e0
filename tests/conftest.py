import os

import pytest

from changeflow.operators import skew
from changeflow.session import build_session
from changeflow.stores.store import Store


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small data: disable broadcast joins and trigger salting."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test twice: once with default settings and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
