import os
from pathlib import Path

import pytest

from playmart.session import local_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so test in one with DST transitions.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = local_session(min(8, os.cpu_count()), "4g", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Prevent AQE from coalescing small test datasets into a single partition."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture(params=["windows", "slices"])
def either_ordering(request, monkeypatch):
    """Run a test twice: with the defaults, and with every group treated as too large for a window function."""
    if request.param == "slices":
        monkeypatch.setattr("playmart.operators.ordering.MAX_WINDOW_ROWS", 1)
