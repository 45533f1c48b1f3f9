"""Manually entered receipts, used as ground truth for evaluating extractions and training models."""

from pyspark.sql import DataFrame

from tillroll.functions.dates import parse_iso_date
from tillroll.functions.money import parse_cents, to_cents
from tillroll.functions.sql import literal, is_in, struct
from tillroll.functions.text import match_key
from tillroll.operators.frames import compute_once, last_per_key, lookup, project
from tillroll.operators.receipts import CURRENCY, HEADERS, HeaderField
from tillroll.rules import CURRENCIES

_RECORD_ORDER = ("keyed_at", "record_id")


def get_latest_records(
    records: DataFrame, *columns: str, **derived_columns: str
) -> DataFrame:
    """Select the given columns from the latest manual record for each receipt.

    Paper-only records, which have no ``receipt_id``, are all retained.
    """
    paper_record_key = "IF(receipt_id IS NULL, record_id, NULL) AS _slip"
    projected = project(
        records,
        "receipt_id",
        paper_record_key,
        *_RECORD_ORDER,
        *columns,
        **derived_columns,
    )
    return last_per_key(projected, ["receipt_id", "_slip"], _RECORD_ORDER).drop(
        "_slip", *_RECORD_ORDER
    )


def _normalize_extracted_header(header: HeaderField) -> str:
    """Return a SQL expression that normalizes an extracted header to a string for comparison."""
    exprs_by_kind = {
        "text": match_key(header.column),
        "date": header.column,
        "money": to_cents(header.column),
    }
    return f"string({exprs_by_kind[header.kind]})"


def _normalize_manual_header(header: HeaderField) -> str:
    """Return a SQL expression that normalizes a manually entered header for comparison. Invalid values become null."""
    if header.kind == "date":
        return f"string({parse_iso_date('purchase_date')})"
    if header.kind == "money":
        return f"string({parse_cents(header.column)}.cents)"
    key = f"nullif({match_key(header.column)}, '')"
    return (
        f"IF(NOT {is_in(key, map(str.lower, CURRENCIES))}, 'other', {key})"
        if header == CURRENCY
        else key
    )


def _build_comparison_expr(header: HeaderField) -> str:
    comparison = struct(
        field=literal(header.field),
        confidence=f"nvl({header.confidence}, 0D)",
        missing=f"{header.column} IS NULL",
        correct=f"{_normalize_extracted_header(header)} <=> typed.{header.field}",
    )
    return f"IF(typed.{header.field} IS NULL, NULL, {comparison})"


def compare_with_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``comparisons``: a (field, confidence, missing, correct) struct for each header with a valid manual value."""
    ground_truth = get_latest_records(
        records,
        typed=struct(
            {header.field: _normalize_manual_header(header) for header in HEADERS}
        ),
    )
    comparisons = (
        f"array_compact(array({', '.join(map(_build_comparison_expr, HEADERS))}))"
    )
    return compute_once(
        lookup(headers, ground_truth, ["receipt_id"]), "comparisons", comparisons
    ).drop("typed")
