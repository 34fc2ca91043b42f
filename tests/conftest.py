import os

import pytest

from shelfmill.plans.load import Load
from shelfmill.runtime import setting
from shelfmill.session import build_session
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.folders import OutputFolder
from tests import awkward_shop
from tests.support import QueryRunner, make_df, write_tables

# The optimizing JIT compiler, concurrent GC and RocksDB are not worth their overhead on tiny inputs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE_PROVIDER,
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def dataset(request, spark, sample_dir, tmp_path_factory):
    """Yield a query runner for each dataset. The "awkward" one forces large-table code paths."""
    session, data_dir = spark.newSession(), sample_dir
    if request.param == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward_shop.tables()
        )
    elif request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    runner = QueryRunner(session, data_dir)
    yield runner
    runner.close()


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcast joins to simulate production-sized tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def load(spark, tmp_path):
    """Return a Load whose target catalog already contains one book."""
    existing_df = make_df(
        spark, "books", [{"seq": 100, "book_key": "/old/", "book_name": "stored"}]
    )
    catalog = Catalog.at(spark, f"{tmp_path}/catalog").adopt(existing_df)
    return Load(catalog, OutputFolder(spark, f"{tmp_path}/audit"))
