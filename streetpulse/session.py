"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "streetpulse", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_CONFIG | (config or {}))
        .getOrCreate()
    )
