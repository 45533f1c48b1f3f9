"""Streaming jobs for uploaded files: deduplication, sessionization and assignment matching."""

from pyspark.sql import DataFrame

from tillroll.functions.dates import time_bucket
from tillroll.operators.frames import KeySet, extend, lookup, project, summarize
from tillroll.operators.ingest import filter_accepted_files
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.scratch import materialize
from tillroll.sources.stored import StoredTable
from tillroll.streaming.merged import MergedTable
from tillroll.streaming.runner import cached, for_each_batch

_DISTINCT_SCHEMA = (
    "receipt_id STRING, content_bytes BIGINT, source_path STRING, content BINARY"
)
_SESSION_SCHEMA = "upload_book STRING, first_at TIMESTAMP, last_at TIMESTAMP, file_count BIGINT, total_bytes BIGINT"
_MATCH_SCHEMA = "file_path STRING, receipt_id STRING, modified_at TIMESTAMP, matched BOOLEAN, book_id STRING, assigned_at TIMESTAMP"


def append_distinct_receipts(
    files: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate files by content, append new receipts with their binary content, and return the table.

    Deduplication runs against the output table, so there is no streaming state to grow or lose. The copy to keep is
    selected using only IDs and paths, and its content is then read from the batch.
    """
    table = StoredTable(files.sparkSession, path, _DISTINCT_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        accepted_files = filter_accepted_files(batch, rules)
        with cached(
            summarize(accepted_files, ["receipt_id"], file_path="min(file_path)")
        ) as distinct_receipts:
            existing_receipts = table.read(
                KeySet.of(distinct_receipts.select("receipt_id")).narrow
            )
            new_paths = materialize(
                distinct_receipts.join(
                    existing_receipts, "receipt_id", "left_anti"
                ).select("file_path"),
                "unseen",
            )
        new_files = KeySet.of(new_paths).select(accepted_files)
        columns = {
            "content_bytes": "bigint(length(content))",
            "source_path": "file_path",
            "content": "content",
        }
        table.append(project(new_files, "receipt_id", **columns), batch_id)

    for_each_batch(files, path, process_batch)
    return table.read()


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each book's upload sessions that overlap or are at most ``gap_seconds`` apart.

    Sessions that start in the same ``gap_seconds`` time bucket always merge, so they are pre-aggregated before the
    shuffle. Each window partition then has at most one row per bucket, regardless of the book's file count.
    """
    aggregations = {
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        "file_count": "sum(file_count)",
        "total_bytes": "sum(total_bytes)",
    }
    buckets = summarize(
        extend(sessions, slot=time_bucket("first_at", gap_seconds)),
        ["upload_book", "slot"],
        **aggregations,
    )
    window_spec = "PARTITION BY upload_book ORDER BY slot"
    max_prior_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_start_flags = extend(
        buckets,
        starts=f"unix_micros(first_at) - unix_micros({max_prior_end}) > {gap_seconds:d} * 1000000L",
    )
    with_session_ids = extend(
        with_start_flags, session=f"count_if(starts) OVER ({window_spec})"
    )
    return summarize(with_session_ids, ["upload_book", "session"], **aggregations).drop(
        "session"
    )


def track_upload_sessions(
    files: DataFrame, path: str, gap_seconds: int = 600
) -> DataFrame:
    """Update and return a table of upload sessions per book. Late-arriving files can extend or merge sessions."""
    stored_table = StoredTable(files.sparkSession, path, _SESSION_SCHEMA)
    merged_table = MergedTable(
        stored_table,
        ["upload_book"],
        lambda sessions: merge_sessions(sessions, gap_seconds),
    )
    single_file_sessions = project(
        files.where("upload_book IS NOT NULL"),
        "upload_book",
        first_at="modified_at",
        last_at="modified_at",
        file_count="1L",
        total_bytes="size_bytes",
    )
    for_each_batch(single_file_sessions, path, merged_table.merge)
    return stored_table.read()


def match_assignments(
    files: DataFrame,
    assignments: DataFrame,
    output_dir: str,
    tolerance_seconds: int = 3600,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update and return a table of all accepted uploads, matched to assignments within ``tolerance_seconds``.

    An upload with no match is written immediately and updated if a matching assignment arrives later. A stream-stream
    join could do neither without a watermark that drops late rows, so both sides are stored in tables instead, and
    each micro-batch reads only the rows for its own receipt IDs.
    """
    spark = files.sparkSession
    upload_columns = ("file_path", "receipt_id", "modified_at")
    assignments_table = StoredTable(
        spark, f"{output_dir}/assignments", assignments.schema
    )
    uploads_table = StoredTable(spark, f"{output_dir}/uploads", _MATCH_SCHEMA)
    merged_table = MergedTable.keeping_last(
        uploads_table, ["receipt_id", "file_path"], ["assigned_at", "book_id"]
    )
    within_tolerance = f"abs(unix_micros(assigned_at) - unix_micros(modified_at)) <= {tolerance_seconds:d} * 1000000L"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_assignments = batch.where("file_path IS NULL").select(
                *assignments.columns
            )
            new_uploads = batch.where("file_path IS NOT NULL").select(*upload_columns)
            batch_receipt_ids = KeySet.of(batch.select("receipt_id"))
            unmatched_uploads = (
                uploads_table.read(batch_receipt_ids.narrow)
                .where("NOT matched")
                .select(*upload_columns)
            )
            assignments_table.append(new_assignments, batch_id)
            enriched_uploads = lookup(
                new_uploads,
                assignments_table.read(batch_receipt_ids.narrow),
                ["receipt_id"],
                where=within_tolerance,
            )
            late_matches = lookup(
                unmatched_uploads,
                new_assignments,
                ["receipt_id"],
                "inner",
                where=within_tolerance,
            )
            match_columns = (
                "assigned_at IS NOT NULL AS matched",
                "book_id",
                "assigned_at",
            )
            merged_table.merge(
                project(
                    enriched_uploads.unionByName(late_matches),
                    *upload_columns,
                    *match_columns,
                ),
                batch_id,
            )

    combined_stream = (
        filter_accepted_files(files, rules)
        .select(*upload_columns)
        .unionByName(assignments, allowMissingColumns=True)
    )
    for_each_batch(combined_stream, output_dir, process_batch)
    return uploads_table.read()
