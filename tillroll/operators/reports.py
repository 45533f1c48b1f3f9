"""Read-only reports that trace files through the pipeline stages and explain where they stopped."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.dates import utc_day
from tillroll.functions.replies import score_bucket
from tillroll.functions.sql import literal
from tillroll.functions.text import file_name
from tillroll.operators.books import Books
from tillroll.operators.frames import extend, sort_report, project, summarize
from tillroll.operators.proposals import (
    IS_READY_PROPOSAL,
    build_proposals,
    proposal_status,
)
from tillroll.operators.receipts import (
    IS_READY,
    MERCHANT,
    TOTAL,
    parse_headers,
    validation_status,
)
from tillroll.rules import DEFAULT_RULES, Rules

# The titles of the six stage tables, in stage order.
LAYERS = (
    "Bronze: raw files",
    "Silver: parsed documents",
    "Silver: extracted fields",
    "Gold: validated receipts",
    "Silver: account recommendations",
    "Gold: transaction proposals",
)


def _select_ordered_by_file_name(
    files: DataFrame, *columns: str, **derived_columns: str
) -> DataFrame:
    report = project(
        files,
        "source_path",
        f"{file_name('source_path')} AS source_file",
        *columns,
        **derived_columns,
    )
    return sort_report(report, "source_file", "source_path")


def count_rows_by_layer(tables: Sequence[DataFrame]) -> DataFrame:
    """Count the rows in each of the six stage tables, which must be passed in stage order."""
    counts = (
        project(
            table, layer_order=str(order), layer=literal(title), record_count="count(*)"
        )
        for order, (title, table) in enumerate(
            zip(LAYERS, tables, strict=True), start=1
        )
    )
    return functools.reduce(DataFrame.union, counts).orderBy("layer_order")


def file_inventory(bronze: DataFrame) -> DataFrame:
    """List the ingested files sorted by name, without their binary content."""
    return _select_ordered_by_file_name(
        bronze, "receipt_id", "source_size_bytes", "source_modified_at", "ingested_at"
    )


def extraction_evidence(extracted: DataFrame) -> DataFrame:
    """Report each file's extracted merchant and total, their confidence scores and the merchant citations."""
    return _select_ordered_by_file_name(
        parse_headers(extracted, (MERCHANT, TOTAL), citations=True),
        "extraction_schema_version AS schema_version",
        "merchant",
        "merchant_confidence",
        f"{MERCHANT.decoded}.citation_ids AS merchant_citations",
        "total",
        "total_confidence",
        "extraction_error",
    )


def validation_report(receipts: DataFrame) -> DataFrame:
    """Report each file's amounts, both reconciliation checks, minimum confidence and validation status."""
    value_columns = (
        "merchant",
        "receipt_date",
        "currency",
        "subtotal",
        "tax",
        "total",
        "line_items_total",
    )
    check_columns = (
        "totals_reconcile",
        "line_items_reconcile",
        "minimum_header_confidence",
        "validation_status",
    )
    return _select_ordered_by_file_name(receipts, *value_columns, *check_columns)


def recommendation_report(proposals: DataFrame) -> DataFrame:
    """Report each valid file's book, available account count and unvalidated model response, sorted by merchant."""
    request_columns = (
        "source_path",
        "merchant",
        "book_id",
        "account_policy",
        "available_account_count",
    )
    response_columns = (
        "decision",
        "existing_account",
        "suggested_new_account",
        "rationale",
        "decision_confidence",
    )
    return sort_report(
        project(proposals, *request_columns, *response_columns, "context_error"),
        "merchant",
        "source_path",
    )


def receipt_summary(outcomes: DataFrame) -> DataFrame:
    """Report every file's validation status, with its proposal and postings where available."""
    receipt_columns = ("merchant", "total", "validation_status")
    category_columns = (
        "book_id",
        "decision",
        "account_action",
        "categorization_account",
        "recommendation_confidence",
    )
    return _select_ordered_by_file_name(
        outcomes,
        *receipt_columns,
        *category_columns,
        "proposal_status",
        "proposal_balanced",
        "proposed_postings",
    )


def build_book_status_funnel(outcomes: DataFrame) -> DataFrame:
    """Count files by book, final stage and status. Expects the output of ``build_receipt_outcomes``."""
    final_statuses = project(
        outcomes,
        "receipt_id",
        "ingested_at",
        book_id="nvl(assigned_book, '(unassigned)')",
        stage=f"IF({IS_READY}, 'proposal', 'receipt')",
        status="nvl(proposal_status, validation_status)",
    )
    counts = summarize(
        final_statuses,
        ["book_id", "stage", "status"],
        file_count="count(*)",
        receipt_count="count(DISTINCT receipt_id)",
        oldest_ingested_at="min(ingested_at)",
    )
    # After aggregation each book has one row per status, so window partitions are small even for the largest book.
    return extend(
        counts, share="file_count / sum(file_count) OVER (PARTITION BY book_id)"
    )


def compute_daily_extraction_health(receipts: DataFrame) -> DataFrame:
    """Compute extraction metrics per UTC day, with a rolling 7-day ready rate ending on that day."""
    daily_metrics = summarize(
        extend(receipts, day=utc_day("ingested_at")),
        ["day"],
        file_count="count(*)",
        error_count="count_if(validation_status = 'extraction_error')",
        mismatch_count="count_if(validation_status = 'arithmetic_mismatch')",
        ready_count=f"count_if({IS_READY})",
        mean_confidence="avg(minimum_header_confidence)",
    )
    window_rows = extend(
        daily_metrics, ingest_day="explode(sequence(day, date_add(day, 6)))"
    )
    same_day_aggs = {
        name: f"max({name}) FILTER (WHERE day = ingest_day)"
        for name in daily_metrics.columns
        if name != "day"
    }
    rolling_metrics = summarize(
        window_rows,
        ["ingest_day"],
        **same_day_aggs,
        ready_rate_7d="sum(ready_count) / sum(file_count)",
    )
    return rolling_metrics.where("file_count IS NOT NULL")


def sweep_thresholds(proposals: DataFrame, min_percent: int) -> DataFrame:
    """Count the receipts and proposals that would be ready at each confidence threshold from ``min_percent`` to 100.

    ``proposals`` must have been validated and built with the lowest threshold. Each file is reduced to the highest
    threshold it passes, so the data is scanned once regardless of the number of thresholds.
    """
    receipt_max_threshold = score_bucket("minimum_header_confidence", 100)
    combined_max_threshold = score_bucket(
        "least(minimum_header_confidence, recommendation_confidence)", 100
    )
    proposal_max_threshold = f"IF({IS_READY_PROPOSAL}, {combined_max_threshold}, -1)"
    max_thresholds = project(
        proposals,
        receipt_limit=receipt_max_threshold,
        proposal_limit=proposal_max_threshold,
    )
    histogram = summarize(max_thresholds, max_thresholds.columns, files="count(*)")
    zero_count_row = project(
        proposals.sparkSession.range(1),
        receipt_limit="-1",
        proposal_limit="-1",
        files="0L",
    )
    return summarize(
        extend(
            histogram.union(zero_count_row),
            threshold_percent=f"explode(sequence({min_percent:d}, 100))",
        ),
        ["threshold_percent"],
        ready_receipts="sum(IF(receipt_limit >= threshold_percent, files, 0))",
        ready_proposals="sum(IF(proposal_limit >= threshold_percent, files, 0))",
    )


def flag_changed_outcomes(
    outcomes: DataFrame, relaxed_rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``changed`` to ``build_receipt_outcomes`` rows: whether either status differs under ``relaxed_rules``."""
    receipt_differs = f"validation_status <> {validation_status(relaxed_rules)}"
    proposal_differs = f"proposal_status <> {proposal_status(relaxed_rules)}"
    return extend(
        outcomes, changed=f"({receipt_differs} OR {proposal_differs}) IS TRUE"
    )


def compute_change_impact(
    receipts: DataFrame,
    old_books: Books,
    new_books: Books,
    recommendations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the valid files whose proposal differs between the old and new books, given the same recommendations."""
    compared_columns = {
        "book": "book_id",
        "account": "categorization_account",
        "action": "account_action",
        "payment": "default_payment_account",
        "status": "proposal_status",
    }
    outcome_expr = f"struct({', '.join(compared_columns.values())})"
    passthrough_columns = ("source_path", "receipt_id", "total", "validation_status")
    baseline = project(
        build_proposals(receipts, old_books, recommendations, rules),
        *passthrough_columns,
        old=outcome_expr,
    )
    comparison = extend(
        build_proposals(baseline, new_books, recommendations, rules), new=outcome_expr
    )
    diff_columns = {
        f"{side}_{name}": f"{side}.{column}"
        for name, column in compared_columns.items()
        for side in ("old", "new")
    }
    return project(
        comparison.where("old IS DISTINCT FROM new"),
        "source_path",
        "receipt_id",
        **diff_columns,
    )
