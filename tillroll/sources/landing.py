"""Landing sources for receipt files: an upload folder or a Parquet table."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import list_files, read_files
from tillroll.sources.schemas import LANDED_FILES_SCHEMA
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import BYTES_PER_BATCH, stream_parquet
from tillroll.streaming.runner import for_each_batch


class FileConsumer(NamedTuple):
    """The state and callbacks of a consumer of landed files.

    Attributes:
        seen: The ``file_path`` of every file consumed so far.
        progress_folder: The checkpoint location a landing source may use for this consumer.
        store: Stores a batch of new files. Batches that may be redelivered after a restart come with a batch ID.
        inspect: Optional validation hook, called with all new files before the first batch. Raise to reject them.
    """

    seen: DataFrame
    progress_folder: str
    store: Callable[[DataFrame, int | None], None]
    inspect: Callable[[DataFrame], None] | None = None


class LandingSource(Protocol):
    """A source of landed files, each with a ``file_path``, ``modified_at`` and ``size_bytes``."""

    def deliver(self, spark: SparkSession, consumer: FileConsumer) -> None:
        """Deliver unprocessed files to the consumer in batches."""

    def with_content(self, files: DataFrame) -> DataFrame:
        """Return the given files from a batch with their ``content`` column."""


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder of uploaded raw files, including any subfolders.

    It is listed once per ingest, and only new files are opened. A path is read once, even if it is later overwritten.
    """

    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def deliver(self, spark: SparkSession, consumer: FileConsumer) -> None:
        backlog = materialize(
            list_files(spark, self.path).join(consumer.seen, "file_path", "left_anti"),
            "backlog",
        )
        if consumer.inspect:
            consumer.inspect(backlog)
        num_batches = math.ceil(
            backlog.selectExpr("nvl(sum(size_bytes + 1), 0)").first()[0]
            / self.bytes_per_batch
        )
        for batch_index in range(num_batches):
            consumer.store(
                backlog.where(
                    f"pmod(xxhash64(file_path), {num_batches}) = {batch_index}"
                ),
                None,
            )

    def with_content(self, files: DataFrame) -> DataFrame:
        return read_files(files, self.path)


@dataclass(frozen=True)
class LandingTable:
    """A Parquet landing table with one row per file, which avoids storing millions of small files.

    It is read as a stream, so it must be append-only (new Parquet files only), and no path may be delivered twice.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def deliver(self, spark: SparkSession, consumer: FileConsumer) -> None:
        if consumer.inspect:
            landed_files = spark.read.schema(LANDED_FILES_SCHEMA).parquet(self.path)
            consumer.inspect(landed_files.join(consumer.seen, "file_path", "left_anti"))
        file_stream = stream_parquet(
            spark, self.path, LANDED_FILES_SCHEMA, **self.options
        )
        for_each_batch(file_stream, consumer.progress_folder, consumer.store)

    def with_content(self, files: DataFrame) -> DataFrame:
        return files
