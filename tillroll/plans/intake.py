"""Ingest each landed file exactly once, into the bronze table or into quarantine with a rejection reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import extend, project
from tillroll.operators.ingest import (
    EMPTY_FILE,
    UNSUPPORTED_TYPE,
    identify_receipts,
    filter_rejected_files,
    rejection_reason,
    require_non_empty_files,
)
from tillroll.parallel import run_concurrently
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.landing import LandingSource, FileConsumer
from tillroll.sources.schemas import LANDED_FILES_SCHEMA
from tillroll.sources.stored import StoredTable

BRONZE_TABLE = "bronze_receipt_files"
QUARANTINE_TABLE = "bronze_quarantine"

_BRONZE_SCHEMA = (
    "receipt_id STRING, source_path STRING, source_modified_at TIMESTAMP, source_size_bytes BIGINT, content BINARY, "
    "ingested_at TIMESTAMP, update_number INT"
)
_QUARANTINE_SCHEMA = (
    f"{LANDED_FILES_SCHEMA}, extension STRING, reason STRING, update_number INT"
)


class IngestCounts(NamedTuple):
    """Counts of one update's new files, by ingestion outcome."""

    accepted: int
    unsupported: int
    empty: int


class IngestTables:
    """The bronze and quarantine tables under one folder. Each landed file is stored in exactly one, with its content."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.bronze = StoredTable(spark, f"{folder}/{BRONZE_TABLE}", _BRONZE_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{folder}/{QUARANTINE_TABLE}", _QUARANTINE_SCHEMA
        )

    def seen(self) -> DataFrame:
        """Return ``file_path``, ``size_bytes``, ``update_number`` and any rejection ``reason`` for all ingested files."""
        accepted = project(
            self.bronze.read(),
            "update_number",
            file_path="source_path",
            size_bytes="source_size_bytes",
        )
        rejected = self.quarantine.read().select(*accepted.columns, "reason")
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def ingest_incremental(
        self,
        landing: LandingSource,
        update_number: int = 1,
        rules: Rules = DEFAULT_RULES,
        *,
        fail_on_empty: bool = False,
    ) -> None:
        """Ingest new files, tagging each with ``update_number``.

        Raises:
            ValueError: If ``fail_on_empty`` is set and a new file is empty. The whole backlog is validated before
                anything is written, so the next update succeeds once that file has been replaced.
        """

        def write_batch(batch: DataFrame, batch_id: int | None) -> None:
            valid_df, invalid_df = (
                batch.where(f"{rejection_reason(rules)} {predicate}")
                for predicate in ("IS NULL", "IS NOT NULL")
            )
            accepted = require_non_empty_files(
                identify_receipts(landing.with_content(valid_df))
            )
            rejected = filter_rejected_files(landing.with_content(invalid_df), rules)
            run_concurrently(
                self.spark,
                lambda: self.bronze.append(
                    extend(accepted, update_number=f"{update_number:d}"), batch_id
                ),
                lambda: self.quarantine.append(
                    extend(rejected, update_number=f"{update_number:d}"), batch_id
                ),
            )

        validate_backlog = _fail_on_empty_files if fail_on_empty else None
        landing.deliver(
            self.spark,
            FileConsumer(
                self.seen().select("file_path"),
                self.bronze.path,
                write_batch,
                validate_backlog,
            ),
        )
        if not self.bronze.version():
            self.bronze.replace(self.bronze.read())

    def counts(self, update_number: int) -> IngestCounts:
        """Count an update's files from the stored tables, so that a resumed update does not double-count."""
        count_exprs = (
            f"count_if(reason {predicate})"
            for predicate in ("IS NULL", f"= '{UNSUPPORTED_TYPE}'", f"= '{EMPTY_FILE}'")
        )
        return IngestCounts(
            *self.seen()
            .where(f"update_number = {update_number:d}")
            .selectExpr(*count_exprs)
            .first()
        )


def _fail_on_empty_files(backlog: DataFrame) -> None:
    if (
        empty_file_path := backlog.where("size_bytes <= 0")
        .selectExpr("min(file_path)")
        .first()[0]
    ):
        raise ValueError(f"empty receipt file: {empty_file_path}")
