"""Schemas and readers for the text corpus tables, and the fold-based training/evaluation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import Storage

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Spark's minimum input split size. A table with fewer bytes than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table with ``read_table``, repartitioning by id if it is too small to give every core a split."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Storage(spark, data_dir).size_in_bytes(f"{data_dir}/{name}.parquet")
    return (
        df.repartition(num_cores, df.columns[0])
        if size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a row is in the held-out fold, based on the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return ``(doc_id, label)`` for the given label column, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", F.col(column).alias("label"))
    )
