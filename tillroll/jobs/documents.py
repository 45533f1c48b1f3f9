"""Jobs that parse receipt files into lines, extract fields from the lines, and validate the resulting receipts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import struct
from tillroll.jobs.inputs import Inputs, store
from tillroll.operators import documents, extraction, receipts
from tillroll.operators.frames import project
from tillroll.operators.ingest import build_bronze_rows
from tillroll.operators.readers import Reader
from tillroll.operators.specification import OTHER, Field, Specification
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.tables import repartition_small_scan

# Optional point-of-sale fields that are commonly printed but not required by the receipt schema.
TILL_DETAILS_SPEC = Specification(
    fields=(
        Field("receipt_number", "string", pattern=r"(?i)\AReceipt #([A-Z0-9]+)\z"),
        Field(
            "tax_rate",
            "number",
            pattern=r"(?i)\A(?:TAX|VAT|GST) (\d{1,3}(?:\.\d{1,3})?)%",
            precision=6,
            scale=3,
        ),
        Field(
            "service",
            "enum",
            pattern=r"(?is)\AService: (.+)\z",
            labels=("COUNTER", "PICKUP", "DELIVERY", OTHER),
        ),
        Field(
            "card_endings",
            "array",
            pattern=r"(?i)\ACard \*{4}(\d{4})\z",
            items=Field("card_ending"),
        ),
    ),
    trim=False,
)


def _read_bronze(inputs: Inputs) -> DataFrame:
    return build_bronze_rows(
        repartition_small_scan(inputs.table("receipt_files"), "file_path")
    )


def text_pdf_extractions(inputs: Inputs) -> DataFrame:
    """Extract receipt fields from every accepted text PDF using the receipt regex patterns."""
    return extraction.extract_receipts(
        documents.parse_documents(_read_bronze(inputs)).where(documents.HAS_TEXT_LAYER)
    )


def parse_receipt_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    further_parsers: tuple[Reader, ...] = (),
) -> DataFrame:
    """Parse each accepted file from its text layer or a stored reply, write the document, and return its lines."""
    inputs = Inputs(spark, data_dir)
    parsers = (
        documents.TextLayerParser(),
        documents.StoredReplyParser(inputs.table("parser_replies")),
        *further_parsers,
    )
    parsed = store(
        documents.parse_documents(_read_bronze(inputs), parsers),
        output_dir,
        "parsed_documents",
    )
    return project(
        documents.decode_elements(parsed),
        "source_path",
        "receipt_id",
        "origin",
        lines="nvl(elements.content, array())",
        failed="parse_error IS NOT NULL",
        parse_error="parse_error",
    )


def surface_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable flag, parser version, error and element count for each parser reply."""
    diagnostics = documents.surface_parse_errors(
        Inputs(spark, data_dir).table("parser_replies"), count_elements=True
    )
    return project(
        diagnostics,
        "source_path",
        "receipt_id",
        "readable",
        "parser_version",
        "parse_error",
        "element_count",
    )


def extract_receipt_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each text PDF's extraction with confidence scores and citations, and return typed headers and line items."""
    extracted = store(
        text_pdf_extractions(Inputs(spark, data_dir)), output_dir, "extracted_receipts"
    )
    item_expr = struct(
        {
            name: f"item.{name}"
            for name in ("description", "quantity", "unit_price", "line_total")
        }
    )
    return project(
        receipts.normalize_line_items(receipts.normalize_headers(extracted)),
        "source_path",
        "receipt_id",
        *(header.column for header in receipts.HEADERS),
        line_items=f"transform(line_items, item -> {item_expr})",
    )


def extract_custom_fields(
    spark: SparkSession, data_dir: str, specification: Specification = TILL_DETAILS_SPEC
) -> DataFrame:
    """Extract the fields in ``specification`` from the parser replies, each with its source element."""
    extracted = extraction.extract_fields(
        Inputs(spark, data_dir).table("parser_replies"), specification
    )
    return project(
        extracted, "source_path", **extraction.flatten_response_exprs(specification)
    )


def normalize_receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each extraction reply into its error, schema version and seven typed headers with confidence scores."""
    return project(
        receipts.parse_headers(Inputs(spark, data_dir).table("extraction_replies")),
        "source_path",
        "receipt_id",
        "extraction_error",
        "extraction_schema_version",
        *(
            column
            for header in receipts.HEADERS
            for column in (header.column, header.confidence)
        ),
    )


def normalize_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the line items of all extraction replies into typed rows, numbered in printed order."""
    parsed = receipts.parse_extraction(
        Inputs(spark, data_dir).table("extraction_replies"), headers=()
    )
    return receipts.explode_line_items(receipts.normalize_line_items(parsed))


def validate_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse extraction replies, reconcile totals and line items, and write all receipts with their validation status."""
    validated = project(
        Inputs(spark, data_dir, rules).receipts(items=True), *receipts.RECEIPT_COLUMNS
    )
    return project(
        store(validated, output_dir, "receipts"),
        "source_path",
        "receipt_id",
        *(header.column for header in receipts.HEADERS),
        "line_items_total",
        "totals_reconcile",
        "line_items_reconcile",
        "minimum_header_confidence",
        "validation_status",
    )
