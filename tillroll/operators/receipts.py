"""Parse extractor JSON into typed receipts with a validation status.

No step can fail on a bad row, and only deduplication shuffles.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillroll.functions.dates import parse_lenient_date
from tillroll.functions.money import MONEY, QUANTITY
from tillroll.functions.replies import lowest_confidence, read_confidence, read_decimal
from tillroll.functions.sql import first_matching_label, literal, struct
from tillroll.functions.text import match_key, words
from tillroll.operators.frames import compute_once, decode_json, extend, first_per_key
from tillroll.operators.ingest import LINEAGE
from tillroll.rules import DEFAULT_RULES, READY, Rules


class HeaderField(NamedTuple):
    """A required receipt field: its name in replies, its table column and its value type."""

    field: str
    column: str
    kind: str

    @property
    def decoded(self) -> str:
        """The struct path where ``parse_extraction`` puts the field's value, confidence score and citations."""
        return f"extraction.response.{self.field}"

    @property
    def confidence(self) -> str:
        """The name of the field's confidence score column."""
        return f"{self.column}_confidence"


MERCHANT = HeaderField("merchant", "merchant", "text")
DATE = HeaderField("transaction_date", "receipt_date", "date")
CURRENCY = HeaderField("currency", "currency", "text")
SUBTOTAL = HeaderField("subtotal", "subtotal", "money")
TAX = HeaderField("tax", "tax", "money")
TOTAL = HeaderField("total", "total", "money")
PAYMENT_METHOD = HeaderField("payment_method", "payment_method", "text")
HEADERS = (MERCHANT, DATE, CURRENCY, SUBTOTAL, TAX, TOTAL, PAYMENT_METHOD)
AMOUNTS = (SUBTOTAL, TAX, TOTAL)

_ITEM_NUMERIC_TYPES = {"quantity": QUANTITY, "unit_price": MONEY, "line_total": MONEY}
ITEM_FIELDS = ("description", *_ITEM_NUMERIC_TYPES)
# The only line item field that validation needs.
ITEM_AMOUNT = ("line_total",)

RECEIPT_COLUMNS = (
    *LINEAGE,
    "extraction_error",
    "extraction_schema_version",
    "extraction_metadata",
    *(column for header in HEADERS for column in (header.column, header.confidence)),
    "line_items",
    "line_items_total",
    "minimum_header_confidence",
    "totals_reconcile",
    "line_items_reconcile",
    "validation_status",
)

IS_READY = f"validation_status = '{READY}'"
LACKS_LINE_TOTAL = "exists(line_items.line_total, amount -> amount IS NULL)"
SCHEMA_VERSION = "nvl(extraction_schema_version, 'unknown')"
MERCHANT_KEY = match_key("merchant")
PURCHASE_TOKENS = words("merchant", "line_items.description")


def parse_extraction(
    extracted: DataFrame,
    headers: Sequence[HeaderField] = HEADERS,
    item_fields: Sequence[str] = ITEM_FIELDS,
    *,
    citations: bool = False,
) -> DataFrame:
    """Parse ``extracted_receipt`` (JSON text or a variant) into the ``extraction`` struct, unless it already exists.

    Parsing dominates the cost of every job that reads extractions, so request only the fields you need.
    """
    if "extraction" in extracted.columns:
        return extracted
    citation_ddl = ", citation_ids: ARRAY<INT>"
    evidence_ddl = f", confidence_score: DOUBLE{citation_ddl if citations else ''}"
    response_fields = [
        f"{header.field}: STRUCT<value: {'VARIANT' if header in AMOUNTS else 'STRING'}{evidence_ddl}>"
        for header in headers
    ]
    if item_fields:
        item_types = {
            name: "VARIANT" if name in _ITEM_NUMERIC_TYPES else f"STRING{citation_ddl}"
            for name in item_fields
        }
        item_ddl = ", ".join(
            f"{name}: STRUCT<value: {value_type}>"
            for name, value_type in item_types.items()
        )
        response_fields.append(f"line_items: ARRAY<STRUCT<{item_ddl}>>")
    schema = f"error_message: STRING, metadata: VARIANT, response: STRUCT<{', '.join(response_fields)}>"
    return decode_json(extracted, "extraction", "extracted_receipt", schema)


def unpack_extraction_metadata(extracted: DataFrame) -> DataFrame:
    """Add columns for the extraction error, the schema version and the full metadata variant."""
    return extend(
        parse_extraction(extracted),
        extraction_error="extraction.error_message",
        extraction_schema_version="try_variant_get(extraction.metadata, '$.version', 'STRING')",
        extraction_metadata="extraction.metadata",
    )


def normalize_headers(
    extracted: DataFrame, headers: Sequence[HeaderField] = HEADERS
) -> DataFrame:
    """Add each header's typed value and confidence score. Missing or unparseable values become null."""
    columns = {}
    for header in headers:
        value = f"{header.decoded}.value"
        exprs_by_kind = {
            "text": value,
            "date": parse_lenient_date(value),
            "money": read_decimal(value, MONEY),
        }
        columns[header.column] = exprs_by_kind[header.kind]
        columns[header.confidence] = read_confidence(header.decoded)
    return extend(parse_extraction(extracted), **columns)


def parse_headers(
    extracted: DataFrame,
    headers: Sequence[HeaderField] = HEADERS,
    *,
    citations: bool = False,
) -> DataFrame:
    """Add the metadata and the given headers, skipping the cost of parsing line items."""
    parsed = parse_extraction(extracted, headers, item_fields=(), citations=citations)
    return normalize_headers(unpack_extraction_metadata(parsed), headers)


def normalize_line_items(
    extracted: DataFrame, item_fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Add typed ``line_items`` in printed order, each with the citations for its description."""
    field_exprs = {name: f"line.{name}.value" for name in item_fields}
    field_exprs |= {
        name: read_decimal(field_exprs[name], _ITEM_NUMERIC_TYPES[name])
        for name in field_exprs.keys() & _ITEM_NUMERIC_TYPES
    }
    if "description" in field_exprs:
        field_exprs["citation_ids"] = "line.description.citation_ids"
    parsed = parse_extraction(extracted, item_fields=item_fields)
    return extend(
        parsed,
        line_items=f"transform(extraction.response.line_items, line -> {struct(field_exprs)})",
    )


def sum_line_items(receipts: DataFrame) -> DataFrame:
    """Add ``line_items_total``: 0 for an empty array; null if the array or any amount is null, or on overflow."""
    accumulator_type = "DECIMAL(30,2)"
    sum_expr = f"reduce(line_items.line_total, 0::{accumulator_type}, (so_far, amount) -> (so_far + amount)::{accumulator_type})"
    return extend(receipts, line_items_total=f"try_cast({sum_expr} AS {MONEY})")


def header_confidence(receipts: DataFrame) -> DataFrame:
    """Add ``minimum_header_confidence``, treating missing scores as 0."""
    return extend(
        receipts,
        minimum_header_confidence=lowest_confidence(
            *(header.confidence for header in HEADERS)
        ),
    )


def reconcile_totals(receipts: DataFrame) -> DataFrame:
    """Add ``totals_reconcile``: whether subtotal plus tax equals the total. Null only if the total alone is missing."""
    return extend(
        receipts,
        totals_reconcile="IF(subtotal + tax IS NULL, false, subtotal + tax = total)",
    )


def reconcile_line_items(receipts: DataFrame) -> DataFrame:
    """Add ``line_items_reconcile``: whether line items exist and sum to the subtotal. Null if their sum is unknown."""
    reconcile_expr = f"""CASE
        WHEN subtotal IS NULL OR array_size(line_items) = 0 THEN false
        WHEN NOT {LACKS_LINE_TOTAL} THEN line_items_total <=> subtotal END"""
    return extend(receipts, line_items_reconcile=reconcile_expr)


def validation_status(rules: Rules = DEFAULT_RULES) -> str:
    """Return a SQL expression for a receipt's first failed check, or ``ready_for_review`` if all checks pass."""
    items_mismatch = (
        "line_items_reconcile IS NOT TRUE"
        if rules.strict
        else "line_items_reconcile IS FALSE"
    )
    # Failure statuses, in order of precedence.
    failure_conditions = {
        "extraction_error": "extraction_error IS NOT NULL",
        "missing_required_field": " OR ".join(
            f"{header.column} IS NULL" for header in HEADERS
        ),
        "missing_line_items": "nvl(array_size(line_items), 0) = 0",
        "arithmetic_mismatch": f"totals_reconcile IS FALSE OR {items_mismatch}",
        "low_confidence": f"minimum_header_confidence < {literal(rules.confidence_threshold)}",
    }
    return first_matching_label(failure_conditions, otherwise=READY)


def classify_receipts(receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``validation_status``."""
    return compute_once(receipts, "validation_status", validation_status(rules))


def deduplicate_receipts(files: DataFrame) -> DataFrame:
    """Deduplicate by ``receipt_id``, keeping the row with the smallest ``source_path``."""
    return first_per_key(files, ["receipt_id"], ["source_path"])


def validate_receipts(
    extracted: DataFrame,
    rules: Rules = DEFAULT_RULES,
    item_fields: Sequence[str] = ITEM_FIELDS,
) -> DataFrame:
    """Add all ``RECEIPT_COLUMNS`` to extraction rows, retaining receipts that fail validation.

    Strict rules also remove duplicates, except when streaming, where the row to keep may not have arrived yet.
    """
    files = (
        deduplicate_receipts(extracted)
        if rules.strict and not extracted.isStreaming
        else extracted
    )
    return (
        parse_extraction(files, item_fields=item_fields)
        .transform(unpack_extraction_metadata)
        .transform(normalize_headers)
        .transform(normalize_line_items, item_fields)
        .transform(sum_line_items)
        .transform(header_confidence)
        .transform(reconcile_totals)
        .transform(reconcile_line_items)
        .transform(classify_receipts, rules)
    )


def filter_valid_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipts that passed validation. Only these are eligible for a recommendation."""
    return receipts.where(IS_READY)


def explode_line_items(receipts: DataFrame) -> DataFrame:
    """Return one row per line item, numbered from 1 within each file."""
    items = receipts.selectExpr(
        "source_path", "receipt_id", "posexplode(line_items) AS (position, item)"
    )
    return items.selectExpr(
        "source_path", "position + 1 AS item_number", "receipt_id", "item.*"
    )
