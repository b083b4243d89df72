import pytest

from tests.odd_archive import generate_edge_case_tables
from tests.support import write_archive
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillhouse-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))
