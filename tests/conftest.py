import os
from pathlib import Path

import pytest

from duecard import Warehouse, build_session
from duecard.sources.files import Folder
from tests.support.odd_library import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Queries on small test data finish long before the JVM's optimizing compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are shuffled like large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def any_folder(request):
    """Parametrize over the sample, edge-case and empty libraries. The edge-case run also uses `many_partitions`."""
    if request.param == "odd":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def make_folder(tmp_path_factory):
    """Return a factory that writes a library from tuple or dict rows. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("library"), tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a failure into the next commit, just before or just after its manifest is published."""

    def inject_failure(after_publishing=False):
        original_publish = Folder.publish_text

        def failing_publish(folder, name, text):
            monkeypatch.setattr(Folder, "publish_text", original_publish)
            if after_publishing:
                original_publish(folder, name, text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "publish_text", failing_publish)

    return inject_failure
