"""Jobs that join valid receipts to their books, recommend accounts and build balanced ledger proposals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs, resolve_output_folder, store
from tillroll.operators import books, proposals, recommend
from tillroll.operators.frames import project
from tillroll.operators.readers import Reader
from tillroll.operators.receipts import RECEIPT_COLUMNS, filter_valid_receipts
from tillroll.operators.reports import flag_changed_outcomes
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.scratch import materialize
from tillroll.sources.stored import StoredTable


def attach_book_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid receipt with its book, settings and account count, or report the first that is missing."""
    inputs = Inputs(spark, data_dir)
    context = books.attach_book_context(
        filter_valid_receipts(inputs.receipts()), inputs.books()
    )
    return project(context, "source_path", "receipt_id", *proposals.CONTEXT_COLUMNS)


def render_recommendation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the exact text sent to the categorization model for each valid receipt."""
    inputs = Inputs(spark, data_dir)
    book_tables = inputs.books()
    context = books.attach_book_context(
        filter_valid_receipts(inputs.receipts(items=True)), book_tables
    )
    rendered = books.render_context(
        books.attach_account_catalog(
            context, books.build_account_catalogs(book_tables.accounts)
        )
    )
    return project(
        rendered,
        "source_path",
        "receipt_id",
        "book_id",
        "context_error",
        "recommendation_context",
    )


def recommend_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recommenders: Sequence[Reader] = (),
) -> DataFrame:
    """Write a recommendation and its inputs for each valid receipt, using keyword matching by default."""
    inputs = Inputs(spark, data_dir)
    recommenders = recommenders or [
        recommend.KeywordRecommender(inputs.table("category_keywords"))
    ]
    valid_receipts = materialize(
        project(filter_valid_receipts(inputs.receipts(items=True)), *RECEIPT_COLUMNS),
        "ready",
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/account_recommendations"
    )
    table.replace(
        recommend.recommend_accounts(
            valid_receipts, inputs.books(), recommenders, for_table=table
        )
    )
    return project(
        proposals.recommendation_confidence(
            proposals.unpack_recommendations(table.read())
        ),
        "source_path",
        "receipt_id",
        "book_id",
        "context_error",
        "decision",
        "existing_account",
        "suggested_new_account",
        confidence="nvl2(context_error, NULL, recommendation_confidence)",
        rationale="rationale",
    )


def unpack_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest reply for each receipt and book, with the minimum of its two relevant confidence scores."""
    latest_recommendations = Inputs(spark, data_dir).recommendations(rationale=True)
    recommendation_columns = (
        *proposals.RECOMMENDATION_COLUMNS,
        "recommendation_confidence",
    )
    return project(
        latest_recommendations,
        *proposals.REPLY_KEY,
        "reply_id",
        *recommendation_columns,
    )


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each latest recommendation against its book's chart of accounts and report account reuse or creation."""
    inputs = Inputs(spark, data_dir)
    return project(
        proposals.resolve_accounts(
            inputs.recommendations(), inputs.table("book_accounts")
        ),
        *proposals.REPLY_KEY,
        "recommendation_error",
        "decision",
        "existing_account",
        "suggested_new_account",
        "recommendation_confidence",
        "categorization_account",
        "account_action",
    )


def build_ledger_proposals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a proposal with two postings in cents and a review status for each valid receipt."""
    ledger_proposals = project(
        Inputs(spark, data_dir, rules).proposals(items=True, rationale=True),
        *proposals.PROPOSAL_COLUMNS,
    )
    return project(
        store(ledger_proposals, output_dir, "proposals"),
        "source_path",
        "receipt_id",
        "book_id",
        "decision",
        *proposals.RESOLUTION_COLUMNS,
        *proposals.POSTING_COLUMNS,
    )


def strict_receipt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's validation and proposal status under strict rules, flagging changes from default rules."""
    outcomes = flag_changed_outcomes(
        Inputs(spark, data_dir, Rules(strict=True)).outcomes()
    )
    return project(
        outcomes,
        "receipt_id",
        "source_path",
        "validation_status",
        "book_id",
        "proposal_status",
        "changed",
    )
