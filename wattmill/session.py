"""SparkSession configuration tuned for meter data. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Readings compress to 2-3 bytes each in Parquet, so a default split would hold about
    # 50 million rows, and a file under the broadcast threshold could be too large once decompressed.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.fileCompressionFactor": "10",
    # A `file_text` value can be up to 100 KB, and a whole batch must fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most jobs begin with the same stages. Omitting the stage ID from class names lets them reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep per-meter state on disk, and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "wattmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` and spark-submit options override the recommended settings."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting for queries started inside the `with` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
