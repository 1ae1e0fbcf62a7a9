"""Spark session setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A desk batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds a JAR, and per-session class loaders would recompile the generated code for every stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE renders the full plan for the event log after every stage.
    "spark.sql.ui.explainMode": "simple",
}

# Runtime settings, which can be set on an active session. None of them affects query results.
TUNING_DEFAULTS = {
    # One member or book can account for a third of a join's rows. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ids and dates compress so well that, by on-disk size, millions of rows would fit under the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Long strings would produce 64 MB Arrow batches, with several copies of each held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The traffic stream keeps every request id in state, which is too much to store on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the tuning defaults applied. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("duecard").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_DEFAULTS` to the session without overriding values that are already set."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
