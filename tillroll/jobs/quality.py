"""Jobs that evaluate model output quality and flag receipts for manual review."""

import functools

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import literal
from tillroll.jobs.documents import text_pdf_extractions
from tillroll.jobs.inputs import Inputs, resolve_output_folder, store
from tillroll.operators import duplicates, quality
from tillroll.operators.documents import surface_parse_errors
from tillroll.operators.extraction import PatternExtractor, extract_receipts
from tillroll.operators.frames import project
from tillroll.operators.proposals import resolve_accounts
from tillroll.operators.receipts import ITEM_AMOUNT, parse_headers, validate_receipts
from tillroll.operators.records import compare_with_records
from tillroll.operators.results import parse_variant_column, profile_results
from tillroll.operators.specification import SCANNED_RECEIPT_SPEC
from tillroll.parallel import run_concurrently


def _compared_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return compare_with_records(
        parse_headers(inputs.table("extraction_replies")),
        inputs.table("receipt_records"),
    )


def diagnose_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate and quantify arithmetic discrepancies, including line totals that differ from quantity times price."""
    return quality.diagnose_arithmetic(Inputs(spark, data_dir).receipts(items=True))


def citation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extracted name and amount appears in a line that the model cites for it."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_citations(
        inputs.table("extraction_replies"), inputs.table("parser_replies")
    )


def cross_check_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract each parsed document with regex patterns, and list headers the model missed or extracted differently.

    Unlike a comparison with manually entered records, this covers every document and needs no manual labelling.
    """
    inputs = Inputs(spark, data_dir)
    parsed = surface_parse_errors(inputs.table("parser_replies"))
    pattern_extractions = extract_receipts(
        parsed, [PatternExtractor(SCANNED_RECEIPT_SPEC, where="true")]
    )
    return quality.cross_check(inputs.table("extraction_replies"), pattern_extractions)


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure extraction accuracy against manually entered records, per schema version and header."""
    return quality.extraction_accuracy(_compared_headers(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess calibration by comparing the extractor's confidence scores with its measured accuracy."""
    return quality.confidence_calibration(_compared_headers(spark, data_dir))


def recommendation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per book how often recommended and manually assigned accounts match or share a hierarchy branch."""
    inputs = Inputs(spark, data_dir)
    resolved = resolve_accounts(inputs.recommendations(), inputs.table("book_accounts"))
    return quality.recommendation_agreement(resolved, inputs.table("receipt_records"))


def review_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20
) -> DataFrame:
    """Draw a deterministic, weighted sample of receipts for manual audit, stratified by month and status."""
    return quality.audit_sample(Inputs(spark, data_dir).receipts(), per_stratum)


def unusual_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid receipts whose total is an outlier for their merchant."""
    return quality.find_outlier_totals(Inputs(spark, data_dir).receipts())


def duplicate_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group distinct files for the same purchase, such as a PDF and a photo, to avoid duplicate postings."""
    inputs = Inputs(spark, data_dir)
    extracted = inputs.table("extraction_replies").unionByName(
        text_pdf_extractions(inputs).drop("extractor")
    )
    receipts = validate_receipts(extracted, item_fields=ITEM_AMOUNT)
    return duplicates.duplicate_purchase_groups(
        receipts, inputs.table("receipt_assignments")
    )


def profile_model_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every model result as a VARIANT, and count JSON paths and value types to detect schema drift."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    stages = [
        ("parse", inputs.table("parser_replies"), "parsed_document"),
        ("extract", inputs.table("extraction_replies"), "extracted_receipt"),
        (
            "recommend",
            inputs.scan("recommendation_replies").dropDuplicates(["reply_id"]),
            "account_recommendation",
        ),
    ]

    def write_stage_results(stage: str, replies: DataFrame, column: str) -> DataFrame:
        stored = store(
            parse_variant_column(replies, column), folder, f"{stage}_results"
        )
        return project(stored, "invalid_text", stage=literal(stage), result=column)

    results = run_concurrently(
        spark, *(functools.partial(write_stage_results, *stage) for stage in stages)
    )
    return profile_results(functools.reduce(DataFrame.union, results))
