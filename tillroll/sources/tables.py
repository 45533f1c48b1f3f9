"""Helpers for batch and streaming reads of Parquet input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Split a backlog into micro-batches so that an interruption loses at most one batch of work.
BYTES_PER_BATCH = 512 * 1024**3

STREAM_OPTIONS = {
    # By default Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
    "maxBytesPerTrigger": str(BYTES_PER_BATCH),
}


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet directory or file. The path is passed as a glob, which Spark requires for a single file."""
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    name_glob = "{" + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name) + "}"
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS | options)
        .parquet(parent_dir + separator + name_glob)
    )


def repartition_small_scan(
    df: DataFrame, unique_key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition rows that are expensive to decode if their scan would leave over a third of the cores idle.

    A large table already has enough partitions and is not shuffled. For a stream, pass a batch ``scan`` of the same
    files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df.repartition(num_cores, F.xxhash64(unique_key))
        if 3 * num_partitions < 2 * num_cores
        else df
    )
