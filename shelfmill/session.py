"""SparkSession factory and the library's default Spark configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Delete unreferenced checkpoints so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state keys never expire, so keep the state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark re-renders the plan after every AQE stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A few reports together generate more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local if ``local_cores`` is set, else on the spark-submit master."""
    conf = dict(DEFAULT_SPARK_CONF)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf.update(settings or {})
    return SparkSession.builder.appName("shelfmill").config(map=conf).getOrCreate()
