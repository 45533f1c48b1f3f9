"""Ingest landed files into the bronze table: validate their size and extension, and identify them by content hash."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_day
from tillroll.functions.sql import first_matching_label, literal, matches, struct
from tillroll.functions.text import file_extension
from tillroll.operators.frames import extend, project, summarize
from tillroll.rules import DEFAULT_RULES, Rules

EMPTY_FILE = "empty_file"
UNSUPPORTED_TYPE = "unsupported_type"
# Maps each rejection reason to the name of the violated rule.
RULE_NAMES = {EMPTY_FILE: "non_empty_file", UNSUPPORTED_TYPE: "supported_receipt_type"}

RECEIPT_ID = "sha2(content, 256)"

# Source file columns that are propagated through every stage.
LINEAGE = ("receipt_id", "source_path", "source_size_bytes", "ingested_at")


def _is_supported(path_col: str, rules: Rules) -> str:
    return matches(
        path_col, rf"(?i)\.(?:{'|'.join(map(re.escape, rules.extensions))})\z"
    )


def _rule_violation_exprs(rules: Rules) -> dict[str, str]:
    return {
        EMPTY_FILE: "size_bytes <= 0",
        UNSUPPORTED_TYPE: f"NOT {_is_supported('file_path', rules)}",
    }


def rejection_reason(rules: Rules = DEFAULT_RULES) -> str:
    """Build a SQL expression for a file's rejection reason; null for a valid file. File content is never inspected."""
    return first_matching_label(_rule_violation_exprs(rules))


def filter_accepted_files(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the landed files that pass validation, with ``receipt_id`` added."""
    return extend(
        files.where(f"size_bytes > 0 AND {_is_supported('file_path', rules)}"),
        receipt_id=RECEIPT_ID,
    )


def filter_rejected_files(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the landed files that fail validation, with ``extension`` and the rejection ``reason`` added."""
    with_reason = extend(
        files, extension=file_extension("file_path"), reason=rejection_reason(rules)
    )
    return with_reason.where("reason IS NOT NULL")


def count_rule_outcomes(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the landed files that passed and failed each rule. A file can fail both rules."""
    outcomes = (
        struct(
            rule=literal(rule),
            passed_count=f"count_if(NOT ({violation}))",
            failed_count=f"count_if({violation})",
        )
        for rule, violation in _rule_violation_exprs(rules).items()
    )
    return summarize(files, [], outcomes=f"array({', '.join(outcomes)})").selectExpr(
        "inline(outcomes)"
    )


def build_rule_log_entries(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return an update's passed, failed and quarantined file counts per rule, along with the total ingested.

    ``files`` must have a rejection ``reason`` column, which is null for accepted files.
    """
    entries = (
        struct(
            rule=literal(RULE_NAMES[reason]),
            passed_count=f"count_if(NOT ({violation}))",
            failed_count=f"count_if({violation})",
            quarantined_count=f"count_if(reason = '{reason}')",
            ingested_count="count_if(reason IS NULL)",
        )
        for reason, violation in _rule_violation_exprs(rules).items()
    )
    return summarize(files, [], entries=f"array({', '.join(entries)})").selectExpr(
        "inline(entries)"
    )


def identify_receipts(files: DataFrame) -> DataFrame:
    """Map landed files to bronze rows. The ID is the content's SHA-256, so duplicates share it regardless of name."""
    return project(
        files,
        receipt_id=RECEIPT_ID,
        source_path="file_path",
        source_modified_at="modified_at",
        source_size_bytes="size_bytes",
        content="content",
        ingested_at="current_timestamp()",
    )


def filter_supported_files(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop the files whose name does not end in a supported extension."""
    return bronze.where(_is_supported("source_path", rules))


def require_non_empty_files(bronze: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job on an empty file, reporting its path."""
    return bronze.where(
        "IF(source_size_bytes > 0, true, raise_error(concat('empty receipt file: ', source_path)))"
    )


def build_bronze_rows(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a bronze row for every supported, non-empty file."""
    return filter_supported_files(
        identify_receipts(files.where("size_bytes > 0")), rules
    )


def validate_daily_updates(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate each UTC day's files as one update, which fails entirely if any file is empty. Reads only metadata."""
    updates = summarize(
        extend(
            files, update_day=utc_day("modified_at"), reason=rejection_reason(rules)
        ),
        ["update_day"],
        file_count="count(*)",
        empty_count=f"count_if(reason = '{EMPTY_FILE}')",
        dropped_count=f"count_if(reason = '{UNSUPPORTED_TYPE}')",
        first_empty_path=f"min(file_path) FILTER (WHERE reason = '{EMPTY_FILE}')",
    )
    return extend(updates, outcome="IF(empty_count > 0, 'failed', 'committed')")


def filter_files_in_valid_updates(files: DataFrame) -> DataFrame:
    """Return the landed files from UTC days that have no empty file."""
    # This side has one row per failed day, so it stays small. Broadcast it to avoid shuffling file content.
    failed_days = F.broadcast(
        project(
            files.where("size_bytes <= 0"), failed_day=utc_day("modified_at")
        ).distinct()
    )
    return files.join(
        failed_days, F.expr(f"{utc_day('modified_at')} = failed_day"), "left_anti"
    )
