"""Jobs that ingest landed files, quarantine invalid files and detect duplicate uploads."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import utc_day
from tillroll.jobs.inputs import Inputs, resolve_output_folder, store
from tillroll.operators import books, duplicates, ingest, reports
from tillroll.operators.frames import extend, project, summarize
from tillroll.parallel import run_concurrently
from tillroll.plans.intake import IngestTables
from tillroll.sources.landing import LandingTable
from tillroll.sources.stored import StoredTable


def ingest_receipt_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream newly landed files into the bronze table with their content and hash, and return its file metadata.

    Each run appends its accepted, unsupported and empty file counts to the ``ingest_runs`` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    ingest_tables = IngestTables(spark, folder)
    runs_table = StoredTable(spark, f"{folder}/ingest_runs")
    run_number = runs_table.version() + 1
    ingest_tables.ingest_incremental(
        LandingTable(Inputs(spark, data_dir).path("receipt_files")), run_number
    )
    count_exprs = {
        f"{name}_count": f"{count:d}L"
        for name, count in ingest_tables.counts(run_number)._asdict().items()
    }
    runs_table.append(
        project(
            spark.range(1, numPartitions=1),
            finished_at="current_timestamp()",
            **count_exprs,
        )
    )
    return ingest_tables.bronze.read().drop("content", "update_number")


def quarantine_receipt_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine empty and unsupported files with their content and reason, and write rejection counts per rule."""
    files = Inputs(spark, data_dir).table("receipt_files")
    folder = resolve_output_folder(spark, output_dir)
    quarantined, _ = run_concurrently(
        spark,
        lambda: store(ingest.filter_rejected_files(files), folder, "quarantined_files"),
        lambda: store(
            ingest.count_rule_outcomes(files), folder, "quarantine_rule_counts"
        ),
    )
    return project(
        quarantined, "file_path", "upload_book", "size_bytes", "extension", "reason"
    )


def empty_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily batches, rejecting a whole batch if it contains an empty file, and report each day's outcome."""
    files = Inputs(spark, data_dir).table("receipt_files")
    validated = ingest.require_non_empty_files(
        ingest.build_bronze_rows(ingest.filter_files_in_valid_updates(files))
    )
    bronze = store(validated, output_dir, "gated_bronze_files")
    daily_counts = summarize(
        extend(bronze, update_day=utc_day("source_modified_at")),
        ["update_day"],
        stored="count(*)",
    )
    return project(
        ingest.validate_daily_updates(files).join(daily_counts, "update_day", "left"),
        "update_day",
        "file_count",
        "empty_count",
        "dropped_count",
        "outcome",
        stored_count="nvl(stored, 0)",
        first_empty_path="first_empty_path",
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accepted files by name with their receipt ID, size and timestamps."""
    return reports.file_inventory(
        ingest.build_bronze_rows(Inputs(spark, data_dir).table("receipt_files"))
    )


def audit_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose book assignment is missing or differs from the book they were uploaded for."""
    inputs = Inputs(spark, data_dir)
    return books.audit_assignments(
        inputs.table("receipt_files"), inputs.table("receipt_assignments")
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with identical content and identify the copy to keep in each group."""
    return duplicates.find_duplicate_uploads(
        Inputs(spark, data_dir).table("receipt_files")
    )
