import os
import threading
from pathlib import Path

import pytest

from blotter.session import start_session
from blotter.sources.namespace import Namespace
from blotter.warehouse.star import Warehouse
from tests.messy_tables import write_messy_tables

FAILURE_COUNT = 30
SECONDS_BETWEEN_FAILURES = 0.3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "blotter-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving expose unintended time zone conversions.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def no_broadcast(settings, monkeypatch):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("blotter.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("blotter.operators.joins.BROADCAST_KEYS", -1)
    monkeypatch.setattr("blotter.operators.joins.FILTER_KEYS", -1)


@pytest.fixture
def vanishing_shuffles(spark):
    """Repeatedly unregister all shuffle map output to force stage failures and retries."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(FAILURE_COUNT):
            if not stop_event.wait(SECONDS_BETWEEN_FAILURES):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "my tables"))


@pytest.fixture
def warehouse(namespace):
    return Warehouse(namespace)


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_messy_tables(data_dir, raw_rows=0)
    return str(data_dir)
