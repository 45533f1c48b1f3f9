"""Streaming jobs. Rerunning a job with the same ``output_dir`` processes only new input."""

import functools

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import literal
from tillroll.jobs.inputs import Inputs, resolve_output_folder
from tillroll.operators.frames import project
from tillroll.operators.merge import ACCOUNTS
from tillroll.streaming import books, receipts, uploads


def stream_validate_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming extractions and route each to the ready or blocked receipts table."""
    extractions = Inputs(spark, data_dir).stream("extraction_replies")
    tables = receipts.route_receipts(
        extractions, f"{resolve_output_folder(spark, output_dir)}/routed_receipts"
    )
    output_columns = (
        "source_path",
        "receipt_id",
        "merchant",
        "total",
        "validation_status",
    )
    routed = (
        project(table, *output_columns, route=literal(route))
        for route, table in tables.items()
    )
    return functools.reduce(DataFrame.union, routed)


def stream_status_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly extraction counts by validation status, including arbitrarily late data."""
    extractions = Inputs(spark, data_dir).stream("extraction_replies")
    return receipts.maintain_status_counts(
        extractions, f"{resolve_output_folder(spark, output_dir)}/hourly_statuses"
    )


def stream_distinct_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store uploads deduplicated by content, so repeated uploads incur no extra parsing cost."""
    files = Inputs(spark, data_dir).stream("receipt_files")
    distinct = uploads.append_distinct_receipts(
        files, f"{resolve_output_folder(spark, output_dir)}/distinct_receipts"
    )
    return distinct.drop("content")


def stream_match_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match uploads to assignments in either arrival order, and flag uploads not assigned within an hour."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/matched_uploads"
    return uploads.match_assignments(
        inputs.stream("receipt_files"), inputs.stream("receipt_assignments"), folder
    )


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each book's uploads with a maximum gap of ten minutes, so one notification covers a session."""
    files = Inputs(spark, data_dir).stream("receipt_files")
    return uploads.track_upload_sessions(
        files, f"{resolve_output_folder(spark, output_dir)}/upload_sessions"
    )


def stream_sync_book_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored charts of accounts from the ledger's change feed, handling late and duplicate events."""
    inputs = Inputs(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/synced"
    return books.sync_table(
        inputs.stream(ACCOUNTS.feed), inputs.table(ACCOUNTS.name), ACCOUNTS, folder
    )


def stream_ledger_proposals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update proposals as recommendations arrive. A retry replaces the previous reply."""
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/current_proposals"
    replies = inputs.stream("recommendation_replies")
    return project(
        receipts.maintain_proposals(
            replies, inputs.receipts(items=True), inputs.books(), path
        ),
        "source_path",
        "receipt_id",
        "book_id",
        "reply_id",
        "categorization_account",
        "account_action",
        "amount_cents",
        "proposal_status",
    )
