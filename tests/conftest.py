import os
import time
from pathlib import Path

import pytest

from tests import samples
from tillsight.session import get_session, using_settings

# Spark returns timestamps to Python in the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()

# Simulate query planning at scale, where tables that grow with the data are too large to broadcast.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tests run thousands of tiny queries, so cache and reuse the generated code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("messy"), **samples.make_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark):
    with using_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="module", params=["realistic", "messy"])
def data_dir(request, spark):
    """Provide realistic data with default planner settings, then messy, skewed data with auto-broadcast disabled."""
    is_messy = request.param == "messy"
    with using_settings(spark, NO_BROADCAST if is_messy else {}):
        yield request.getfixturevalue("messy_dir" if is_messy else "medium_dir")
