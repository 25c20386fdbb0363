import os
from pathlib import Path

import duckdb
import pytest

from linernotes.session import build_session
from tests.support.odd_rows import write_with_edge_case_rows
from tests.support.plain_crawl import ReferenceCrawl


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR that whole queries are run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with DST exposes any step that treats a timezone-naive timestamp as an instant.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs span multiple tasks, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given_dir(request, data_root):
    return str(data_root / request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(given_dir, tmp_path_factory):
    """Directory containing the input tables with edge-case rows added."""
    return write_with_edge_case_rows(given_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


@pytest.fixture(scope="session")
def crawl(data_dir):
    """Pure-Python reference results for the raw tables in ``data_dir``."""
    return ReferenceCrawl(data_dir)
