"""Shared fixtures for the Spark session and test datasets."""

import os
from itertools import count

import pytest

from boxwatch.operators.hot_keys import HOT_KEY_ROWS
from boxwatch.session import build_session
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_fleet() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_fleet() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def fleet(spark, tmp_path):
    """Return a factory that writes rows, passed by table name, to a new directory. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_tables(
        spark, tmp_path / f"fleet{next(counter)}", tables
    )


@pytest.fixture
def home(tmp_path) -> str:
    return str(tmp_path / "home")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-data code paths by disabling automatic broadcast joins and lowering the hot key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(HOT_KEY_ROWS, "2")


@pytest.fixture(params=["small", "huge"])
def at_any_scale(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
