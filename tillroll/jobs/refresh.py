"""Jobs that run the full pipeline, from landed files to proposals, and maintain all six stage tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs, resolve_output_folder, read_if_exists
from tillroll.jobs.models import (
    MODEL_EXTRACTIONS,
    MODEL_RECOMMENDATIONS,
    RECOGNIZED_DOCUMENTS,
)
from tillroll.operators import reports
from tillroll.operators.documents import StoredReplyParser, TextLayerParser
from tillroll.operators.extraction import PatternExtractor, StoredExtractions
from tillroll.operators.frames import project
from tillroll.operators.recommend import KeywordRecommender, StoredRecommendations
from tillroll.plans.refresh import RefreshConfig, refresh_tables
from tillroll.plans.rereads import (
    Rereader,
    StoredRereader,
    upgrade,
    build_upgrade_report,
)
from tillroll.plans.stages import STAGE_TABLES
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.landing import LandingTable

_RECEIPT_COLUMNS = (
    "source_path",
    "receipt_id",
    "merchant",
    "total",
    "validation_status",
    "book_id",
)


def stored_replies_config(inputs: Inputs, folder: str) -> RefreshConfig:
    """Build a refresh config that processes text PDFs directly and uses stored replies for everything else.

    Replies from hosted models take precedence over results that the model jobs wrote to the same folder.
    """

    def build_readers(reader_cls: type, replies: DataFrame, table_name: str) -> list:
        fallback_readers = (
            reader_cls(df, table_name)
            for df in read_if_exists(inputs.spark, folder, table_name)
        )
        return [reader_cls(replies), *fallback_readers]

    stored_parsers = build_readers(
        StoredReplyParser, inputs.table("parser_replies"), RECOGNIZED_DOCUMENTS
    )
    stored_extractors = build_readers(
        StoredExtractions, inputs.scan("extraction_replies"), MODEL_EXTRACTIONS
    )
    return RefreshConfig(
        landing=LandingTable(inputs.path("receipt_files")),
        books=inputs.books(),
        folder=folder,
        parsers=[TextLayerParser(), *stored_parsers],
        extractors=[PatternExtractor(), *stored_extractors],
        recommenders=build_readers(
            StoredRecommendations,
            inputs.scan("recommendation_replies"),
            MODEL_RECOMMENDATIONS,
        ),
        rules=inputs.rules,
    )


def model_free_config(inputs: Inputs, folder: str) -> RefreshConfig:
    """Build a refresh config that uses text layers, regex patterns and keywords instead of models."""
    return RefreshConfig(
        landing=LandingTable(inputs.path("receipt_files")),
        books=inputs.books(),
        folder=folder,
        recommenders=(
            KeywordRecommender(inputs.table("category_keywords"), inputs.rules),
        ),
        rules=inputs.rules,
    )


def refresh_receipt_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh all six stage tables and return each accepted file's status. Already ingested files are not reread."""
    config = stored_replies_config(
        Inputs(spark, data_dir, rules), resolve_output_folder(spark, output_dir)
    )
    outcomes = refresh_tables(spark, config).outcomes()
    return project(
        outcomes,
        *_RECEIPT_COLUMNS,
        "categorization_account",
        "account_action",
        "amount_cents",
        "proposal_status"
    )


def propose_from_text_pdfs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the stage tables without any model, and return proposals for the files that could be extracted."""
    config = model_free_config(
        Inputs(spark, data_dir, rules), resolve_output_folder(spark, output_dir)
    )
    extracted_outcomes = (
        refresh_tables(spark, config).outcomes().where("extractor IS NOT NULL")
    )
    proposal_columns = (
        "decision",
        "categorization_account",
        "account_action",
        "proposed_postings",
        "proposal_status",
    )
    return project(extracted_outcomes, *_RECEIPT_COLUMNS, *proposal_columns)


def layer_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the stage tables and return the row count of each."""
    config = stored_replies_config(
        Inputs(spark, data_dir, rules), resolve_output_folder(spark, output_dir)
    )
    tables = refresh_tables(spark, config)
    return reports.count_rows_by_layer([tables.read(stage) for stage in STAGE_TABLES])


def reparse_changed_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parse_version: str = "2.0",
    extraction_version: str = "2.1",
    rereader: Rereader | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the stage tables, reprocess files with results from an older version, and report the changes.

    New results come from the ``reread_replies`` table unless a ``rereader`` such as ``PipelineRereader`` is given.
    """
    inputs = Inputs(spark, data_dir, rules)
    config = stored_replies_config(inputs, resolve_output_folder(spark, output_dir))
    refresh_tables(spark, config)
    upgrade_step = upgrade(
        rereader or StoredRereader(inputs.scan("reread_replies")),
        parse_version,
        extraction_version,
    )
    return build_upgrade_report(
        refresh_tables(spark, replace(config, rereads=[upgrade_step]))
    )
