"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Zstandard compresses hashes and JSON far better than Snappy, even at its fastest level.
COMPRESSION_OPTIONS = {
    "parquet.compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Model results are read in full, so shredded variants would only have to be reassembled. This is set per write so
# that it also applies in sessions configured by the caller.
NO_VARIANT_SHREDDING_OPTIONS = {"spark.sql.variant.inferShreddingSchema": "false"}


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{_get_local_temp_folder().name}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, purpose: str, **write_options: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, computing it once and truncating its lineage."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    frame.write.options(**NO_VARIANT_SHREDDING_OPTIONS | write_options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
