"""Jobs that find and execute pending model calls.

Each job logs its calls under ``output_dir``, so a rerun with the same folder pays only for new requests, and
a refresh in that folder reuses the responses. If no model is configured, requests are logged in full and remain
pending, and every row has an error saying so.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs, resolve_output_folder, store, read_if_exists
from tillroll.models.backends import (
    CommandRecognizer,
    LanguageModel,
    PlaceholderModel,
    TextRecognizer,
)
from tillroll.models.calls import CallPolicy
from tillroll.models.pending import (
    find_pending_calls,
    find_receipts_without_recommendation,
    find_unextracted_documents,
    find_unparsed_images,
)
from tillroll.models.readers import (
    LanguageModelExtractor,
    LanguageModelRecommender,
    OcrParser,
)
from tillroll.operators.documents import (
    decode_elements,
    parse_documents,
    surface_parse_errors,
)
from tillroll.operators.extraction import extract_receipts
from tillroll.operators.frames import extend, project
from tillroll.operators.ingest import build_bronze_rows
from tillroll.operators.proposals import (
    recommendation_confidence,
    resolve_accounts,
    unpack_recommendations,
)
from tillroll.operators.receipts import HEADERS, validate_receipts
from tillroll.operators.recommend import recommend_accounts
from tillroll.operators.specification import RECEIPT_SPEC, Specification
from tillroll.sources.stored import StoredTable

# Output tables of the OCR, extraction and recommendation jobs.
RECOGNIZED_DOCUMENTS = "recognized_documents"
MODEL_EXTRACTIONS = "model_extractions"
MODEL_RECOMMENDATIONS = "model_recommendations"


def pending_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parse, extract and recommend calls that are missing, failed or stale, deduplicated by receipt."""
    inputs = Inputs(spark, data_dir)
    return find_pending_calls(
        build_bronze_rows(inputs.table("receipt_files")),
        inputs.table("parser_replies"),
        inputs.receipts(),
        inputs.table("recommendation_replies"),
        inputs.books(),
    )


def ocr_receipt_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recognizer: TextRecognizer = CommandRecognizer(),
    retry_failed: bool = False,
) -> DataFrame:
    """Run OCR on images that have no parser reply, and write a parsed document or an error for each."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    unparsed_images = find_unparsed_images(
        build_bronze_rows(inputs.scan("receipt_files")), inputs.scan("parser_replies")
    )
    parser = OcrParser(
        recognizer,
        CallPolicy(f"{folder}/recognizer_calls", retry_failed, concurrency=1),
    )
    parsed = store(
        parse_documents(unparsed_images, [parser]), folder, RECOGNIZED_DOCUMENTS
    )
    decoded = decode_elements(surface_parse_errors(parsed))
    return project(
        decoded,
        "source_path",
        "receipt_id",
        "origin",
        "parser_version",
        "elements",
        "parse_error",
    )


def extract_with_language_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel = PlaceholderModel(),
    specification: Specification = RECEIPT_SPEC,
    retry_failed: bool = False,
) -> DataFrame:
    """Run a language model on parsed documents that have no extraction, then write and validate the results."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    parsed = inputs.scan("parser_replies")
    for ocr_documents in read_if_exists(spark, folder, RECOGNIZED_DOCUMENTS):
        parsed = parsed.union(
            ocr_documents.join(parsed, "source_path", "left_anti").select(
                *parsed.columns
            )
        )
    documents = find_unextracted_documents(parsed, inputs.scan("extraction_replies"))
    extractor = LanguageModelExtractor(
        model, specification, CallPolicy(f"{folder}/extraction_calls", retry_failed)
    )
    return project(
        validate_receipts(
            store(extract_receipts(documents, [extractor]), folder, MODEL_EXTRACTIONS)
        ),
        "source_path",
        "receipt_id",
        "extractor",
        "extraction_error",
        *(header.column for header in HEADERS),
        "line_items",
        "minimum_header_confidence",
        "validation_status",
        "extracted_receipt",
    )


def recommend_with_language_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel = PlaceholderModel(),
    retry_failed: bool = False,
) -> DataFrame:
    """Generate, write and validate language model recommendations for valid receipts that have none in their book."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    books = inputs.books()
    receipts = find_receipts_without_recommendation(
        inputs.receipts(items=True), books, inputs.scan("recommendation_replies")
    )
    recommender = LanguageModelRecommender(
        model, CallPolicy(f"{folder}/recommendation_calls", retry_failed)
    )
    table = StoredTable(spark, f"{folder}/{MODEL_RECOMMENDATIONS}")
    recommendations = recommend_accounts(
        receipts, books, [recommender], for_table=table
    )
    table.replace(
        extend(
            recommendations,
            replied_at="current_timestamp()",
            reply_id="xxhash64(source_path)",
        )
    )
    return project(
        resolve_accounts(
            recommendation_confidence(unpack_recommendations(table.read())),
            books.accounts,
        ),
        "source_path",
        "receipt_id",
        "book_id",
        "recommender",
        "recommendation_error",
        "decision",
        "existing_account",
        "suggested_new_account",
        "rationale",
        "recommendation_confidence",
        "categorization_account",
        "account_action",
    )
