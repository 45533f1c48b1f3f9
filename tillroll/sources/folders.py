"""List and read folders of raw files: receipt images, PDFs and manually entered JSON receipts.

Spark's built-in file source holds all paths on the driver, and skips empty files and names like ``_MG_0042.JPG``. Here
executors list the tree once into a DataFrame, which can be filtered before any content is read.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sql import literal, matches
from tillroll.operators.frames import repartition_for_fan_out
from tillroll.sources.schemas import (
    LANDED_FILES_SCHEMA,
    LISTED_FILES_SCHEMA,
    MANUAL_RECEIPT_SCHEMA,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.storage import Storage

_BYTES_PER_BATCH = 32 * 1024**2
# Spark and Hadoop marker files, checksums and in-progress copies. JSON file names may start with "." or "_".
_IGNORED_PATH_PATTERN = r"(?i)/_temporary/|\._COPYING_\z|/[._][^/]*\z(?<!\.json)"

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_file": pa.bool_(),
    }
)


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified path to an Arrow file system and the path within it. For use inside tasks."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe="/:@")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``file_path``, ``modified_at`` and ``size_bytes`` of every file under a folder.

    The tree is traversed breadth-first, with each level's folders distributed across the executors.
    """
    root = Storage(spark, folder).qualified(folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(base_path + path.removeprefix(root))
                )
                rows = [
                    (
                        root + info.path.removeprefix(base_path),
                        info.mtime,
                        info.size,
                        info.is_file,
                    )
                    for info in file_infos
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_LISTING_SCHEMA))
                )

    pending_folders = spark.sql(f"SELECT {literal(root)} AS file_path")
    listing = None
    while listing is None or not pending_folders.isEmpty():
        partitioned = (
            pending_folders
            if listing is None
            else repartition_for_fan_out(pending_folders, "file_path")
        )
        entries = materialize(
            partitioned.mapInArrow(
                list_folders, f"{LISTED_FILES_SCHEMA}, is_file BOOLEAN"
            ),
            "listing",
        )
        listing = entries if listing is None else listing.union(entries)
        pending_folders = entries.where("NOT is_file").select("file_path")
    return listing.where("is_file").drop("is_file")


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``content`` to rows from ``list_files``. Paths are repartitioned across all tasks before reading."""
    root = Storage(listing.sparkSession, folder).qualified(folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for count, path in enumerate(batch["file_path"].to_pylist(), start=1):
                with filesystem.open_input_file(
                    base_path + path.removeprefix(root)
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or count == len(batch):
                    yield batch[count - len(contents) : count].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return repartition_for_fan_out(
        listing.select(*_LISTING_SCHEMA.names[:3]), "file_path"
    ).mapInArrow(read_contents, LANDED_FILES_SCHEMA)


def scan_receipt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a folder, unfiltered, as ``file_path``, ``modified_at``, ``size_bytes`` and ``content``."""
    return read_files(list_files(spark, folder), folder)


def scan_receipt_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read manually entered receipts from UTF-8 JSON files, each holding one object or an array of objects.

    Multiline JSON is supported. Values are not converted or validated. The date field may be named ``purchase_date``
    or ``date``. A malformed file fails the read, because the number of receipts it contained cannot be determined.
    """
    listing = list_files(spark, folder).where(
        f"size_bytes > 0 AND NOT {matches('file_path', _IGNORED_PATH_PATTERN)}"
    )
    schema = literal(
        f"ARRAY<STRUCT<record_id BIGINT, {MANUAL_RECEIPT_SCHEMA}, date STRING>>"
    )
    json_expr = f"trim(LEADING {literal('\N{BOM}')} FROM string(content))"
    records = read_files(listing, folder).selectExpr(
        f"inline(from_json({json_expr}, {schema}, map('mode', 'FAILFAST')))"
    )
    return records.withColumn("purchase_date", F.expr("nvl(purchase_date, date)")).drop(
        "date"
    )
