"""Spark session configuration for receipt processing."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so a skewed partition's size understates its processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Charts of accounts compress 10x or more in Parquet; without this Spark would broadcast some that are too large.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A row can hold a multi-megabyte image, so batch sizes are kept far below Spark's defaults.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    # Stages read model results in full, so shredded variants would only have to be reassembled.
    "spark.sql.variant.writeShredding.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, forcing recompilation on every update.
    "spark.sql.codegen.cache.maxEntries": "3000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
