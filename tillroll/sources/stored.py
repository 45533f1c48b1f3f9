"""File-based tables with atomic commits.

Every write goes to a new numbered subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged, a job can replace the table it is reading, and no file is ever
overwritten or deleted. Each table supports one writer at a time.

A write is a full snapshot, an append, or a patch (an upsert or delete by key). Write cost scales with the size of the
change rather than the size of the table, and readers see only the current rows.

Long string or array suffixes shared by many rows can be deduplicated into a second table that is joined on read.
"""

import functools
import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions.sql import identifier
from tillroll.sources.scratch import COMPRESSION_OPTIONS, NO_VARIANT_SHREDDING_OPTIONS
from tillroll.sources.storage import Storage

# Compact the table into a new snapshot after this many patches to keep reads cheap.
MAX_PATCHES = 64

# Join key into the shared suffix table; null if the row has no shared suffix.
SUFFIX_COLUMN = "_ending"
# Write number of the patch that contains the row; 0 for unpatched rows.
WRITE_ID_COLUMN = "_write"

_WHOLE, _ADDED, _PATCH = "whole", "added", "patch"
_NO_BATCH_ID = -1
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
    **COMPRESSION_OPTIONS,
    **NO_VARIANT_SHREDDING_OPTIONS,
}
_CURRENT_ROWS_SQL = """
SELECT {columns} FROM {{base}} LEFT ANTI JOIN {{patches}} AS patch USING ({keys})
UNION ALL
SELECT {columns} FROM {{patches}} AS patch {unless_replaced}
WHERE NOT _removed AND {has_key}
"""
# The first patch cannot supersede another, so its keys are excluded from the lookup. A single patch skips this join.
_EXCLUDE_SUPERSEDED_SQL = """
LEFT ANTI JOIN (SELECT DISTINCT {keys}, _write FROM {{patches}} WHERE _write > {first}) AS later
ON {same_key} AND later._write > patch._write
"""
# GROUP BY proves the join key is unique, so Spark eliminates the join when a query reads no suffix column. REBALANCE
# gives the join its own shuffle, in which a skewed suffix key can be split across tasks.
_JOIN_SUFFIXES_SQL = """
SELECT {columns} FROM {{own}} AS own
LEFT JOIN (SELECT /*+ REBALANCE */ {key}, first(struct(*)) AS rest FROM {{endings}} GROUP BY {key}) AS shared
ON own.{key} = shared.{key}
"""


class Write(NamedTuple):
    """A committed write, with the ID of the latest micro-batch stored as of that write."""

    path: str
    number: int
    kind: str
    batch_id: int

    @property
    def keys(self) -> list[str]:
        """The key columns of a patch, parsed from its directory name; empty for other writes."""
        return self.kind.split("-")[1:]


class StoredTable:
    """A table stored in a directory. After a ``replace`` it can be either appended to or patched, but not both."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.storage = Storage(spark, self.path)

    def version(self) -> int:
        """Return the number of committed writes, or 0 if the table does not exist yet."""
        return self._last_write().number

    def current_writes(self) -> list[Write]:
        """Return the writes that make up the current version, oldest first."""
        writes = []
        for write in self._writes_newest_first():
            writes.append(write)
            if write.kind == _WHOLE:
                break
        return writes[::-1]

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded writes, which a retention job may delete once they have no readers."""
        superseded_writes = itertools.islice(
            self._writes_newest_first(), len(self.current_writes()), None
        )
        return [write.path for write in superseded_writes]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch of the table's source stream is already committed."""
        return batch_id is not None and batch_id <= self._last_write().batch_id

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        *,
        since: int = 0,
        numbered: bool = False,
    ) -> DataFrame:
        """Read the current version of the table. Later writes are not visible in the returned DataFrame.

        ``key_filter`` may filter rows by key and runs before patches are applied. If ``numbered``, the result includes
        ``WRITE_ID_COLUMN``. Rows with a write ID below ``since`` are excluded, and their files are not scanned.
        """
        rows = self._own_rows(key_filter, since, numbered)
        if SUFFIX_COLUMN not in rows.columns:
            return rows
        suffixes = self._endings._own_rows()
        return self.spark.sql(
            self._with_endings(rows, suffixes), own=rows, endings=suffixes
        )

    def publish(self, name: str) -> None:
        """Create or replace the catalog view ``name`` over the current version of the table."""
        view_sql = self._own_rows_in_sql()
        rows = self._load(self.current_writes()[:1])
        if SUFFIX_COLUMN in rows.columns:
            query = self._with_endings(rows, self._endings._own_rows())
            view_sql = query.format(
                own=f"({view_sql})", endings=f"({self._endings._own_rows_in_sql()})"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view_sql}")

    def keep_endings(self, endings: DataFrame) -> None:
        """Append new suffixes to the suffix table. Call this before writing any row that references them.

        ``endings`` contains the join key ``SUFFIX_COLUMN`` and a subset of the table's columns. On read, each suffix
        is concatenated onto the row's stored value.
        """
        if (
            self.version()
            and SUFFIX_COLUMN not in self._load(self.current_writes()[:1]).columns
        ):
            self.replace(
                self.read().unionByName(
                    endings.select(SUFFIX_COLUMN).limit(0), allowMissingColumns=True
                )
            )
        if self._endings.version():
            endings = endings.join(
                self._endings._own_rows(), SUFFIX_COLUMN, "left_anti"
            )
        self._endings.append(endings.dropDuplicates([SUFFIX_COLUMN]))

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``rows`` as a full snapshot of the table and return them as read back from storage."""
        self.schema = rows.schema
        return self._load([self._write(rows, _WHOLE, batch_id, partition_by)])

    def patch(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys, and delete those with keys in ``cleared``."""
        writes = self.current_writes()
        if not writes:
            self.replace(rows, batch_id)
            return
        changes = rows.selectExpr("*", "false AS _removed")
        if cleared is not None:
            changes = changes.unionByName(
                cleared.selectExpr(*keys, "true AS _removed"), allowMissingColumns=True
            )
        self._write(
            changes.selectExpr("*", f"{writes[-1].number + 1} AS _write"),
            "-".join([_PATCH, *keys]),
            batch_id,
        )
        if len(writes) >= MAX_PATCHES:
            self.replace(self.read())

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, skipping an already committed micro-batch that is replayed after a restart."""
        if not self.has_batch(batch_id):
            self.schema = rows.schema
            self._write(rows, _ADDED, batch_id)

    @functools.cached_property
    def _endings(self) -> "StoredTable":
        return StoredTable(self.spark, f"{self.path}/endings")

    def _own_rows(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        since: int = 0,
        numbered: bool = False,
    ) -> DataFrame:
        writes = self.current_writes()
        unpatched_rows = key_filter(
            self._load([write for write in writes if not write.keys])
        )
        base = unpatched_rows.limit(0) if since else unpatched_rows
        if numbered:
            base = base.selectExpr("*", "0 AS _write")
        patches = [write for write in self._patches(writes) if write.number >= since]
        if not patches:
            return base
        schema = unpatched_rows.selectExpr(
            "*", "0 AS _write", "false AS _removed"
        ).schema
        changes = key_filter(
            self.spark.read.load(
                [write.path for write in patches], self.file_format, schema
            )
        )
        return self.spark.sql(
            self._current_rows(base, patches), base=base, patches=changes
        )

    def _own_rows_in_sql(self) -> str:
        writes = self.current_writes()
        base = [write for write in writes if not write.keys]
        patches = self._patches(writes)
        query = (
            self._current_rows(self._load(base), patches)
            if patches
            else "SELECT * FROM {base}"
        )
        return query.format(base=self._in_sql(base), patches=self._in_sql(patches))

    @staticmethod
    def _with_endings(rows: DataFrame, endings: DataFrame) -> str:
        columns = {
            name: f"own.{name}"
            for name in map(identifier, rows.drop(SUFFIX_COLUMN).columns)
        }
        for name in map(identifier, endings.drop(SUFFIX_COLUMN).columns):
            columns[name] = (
                f"IF(own.{SUFFIX_COLUMN} IS NULL, own.{name}, concat(own.{name}, shared.rest.{name})) AS {name}"
            )
        return _JOIN_SUFFIXES_SQL.format(
            columns=", ".join(columns.values()), key=SUFFIX_COLUMN
        )

    def _load(self, writes: Sequence[Write]) -> DataFrame:
        if not writes and self.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        rows = self.spark.read.load(
            [write.path for write in writes], self.file_format, self.schema
        )
        self.schema = self.schema or rows.schema
        # Without limit(0), Spark does not treat a zero-file scan as empty and reads and shuffles anything joined to it.
        return rows if writes else rows.limit(0)

    def _in_sql(self, writes: Sequence[Write]) -> str:
        dir_names = ",".join(write.path.rpartition("/")[2] for write in writes)
        return f"{self.file_format}.{identifier(f'{self.storage.qualified(self.path)}/{{{dir_names}}}')}"

    @staticmethod
    def _patches(writes: Sequence[Write]) -> list[Write]:
        return [write for write in writes if write.keys]

    @staticmethod
    def _current_rows(base: DataFrame, patches: Sequence[Write]) -> str:
        first, *later = patches
        keys = ", ".join(first.keys)
        join_condition = " AND ".join(
            f"later.{key} = patch.{key}" for key in first.keys
        )
        return _CURRENT_ROWS_SQL.format(
            columns=", ".join(map(identifier, base.columns)),
            keys=keys,
            unless_replaced=(
                _EXCLUDE_SUPERSEDED_SQL.format(
                    keys=keys, first=first.number, same_key=join_condition
                )
                if later
                else ""
            ),
            has_key=" AND ".join(f"{key} IS NOT NULL" for key in first.keys),
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        batch_id: int | None,
        partition_by: Sequence[str] = (),
    ) -> Write:
        last_write = self._last_write()
        number = last_write.number + 1
        batch_id = last_write.batch_id if batch_id is None else batch_id
        path = f"{self.path}/{number:010d}.{kind}.{batch_id}.{uuid.uuid4().hex[:8]}"
        rows.write.save(
            path,
            format=self.file_format,
            partitionBy=list(partition_by) or None,
            **_WRITE_OPTIONS,
        )
        return Write(path, number, kind, batch_id)

    def _last_write(self) -> Write:
        return next(
            self._writes_newest_first(), Write(self.path, 0, _WHOLE, _NO_BATCH_ID)
        )

    def _writes_newest_first(self) -> Iterator[Write]:
        """Yield committed writes, newest first, listing the directory once and checking ``_SUCCESS`` markers lazily."""
        for path in self.storage.find_descending(f"{self.path}/[0-9]*.*.*.*"):
            if self.storage.exists(f"{path}/_SUCCESS"):
                number, kind, batch_id, _ = path.rpartition("/")[2].split(".")
                yield Write(path, int(number), kind, int(batch_id))
