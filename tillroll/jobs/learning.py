"""Machine learning jobs. Those with a ``cutoff`` train on data before it and predict on data at or after it."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.inputs import Inputs, resolve_output_folder, store
from tillroll.learning import accounts, clusters, keywords, line_roles, misreads
from tillroll.learning.saving import save_model
from tillroll.operators.frames import project
from tillroll.sources.scratch import materialize

DEFAULT_CUTOFF = datetime(2026, 10, 1, tzinfo=UTC)


def _before_cutoff(column: str, cutoff: datetime) -> Column:
    return F.col(column) < F.lit(cutoff)


def learn_expense_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on manually assigned accounts, save the model, and predict each later record's account within its book."""
    inputs = Inputs(spark, data_dir)
    is_train = _before_cutoff("keyed_at", cutoff)
    records = inputs.table("receipt_records")
    book_accounts = inputs.table("book_accounts")
    model = accounts.train(records.where(is_train), book_accounts).save(
        f"{resolve_output_folder(spark, output_dir)}/account_model"
    )
    return accounts.predict(
        model, records.where(~is_train).drop("expense_account"), book_accounts
    )


def learn_line_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a line role classifier on field citations, save it, and classify the lines of later documents."""
    inputs = Inputs(spark, data_dir)
    parsed = inputs.table("parser_replies")
    is_train = _before_cutoff("ingested_at", cutoff)
    citations = materialize(
        line_roles.role_citations(inputs.table("extraction_replies")), "citations"
    )
    model = line_roles.train(
        line_roles.labelled_lines(parsed.where(is_train), citations)
    )
    save_model(
        spark, model, f"{resolve_output_folder(spark, output_dir)}/line_role_model"
    )
    predictions = line_roles.predict(
        model, line_roles.labelled_lines(parsed.where(~is_train), citations)
    )
    return project(
        predictions, "source_path", "element_number", "label", "predicted_role"
    )


def learn_misread_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model to detect extraction errors in plausible receipts, save it, and score the risk of later ones."""
    inputs = Inputs(spark, data_dir)
    is_train = _before_cutoff("ingested_at", cutoff)
    labelled = misreads.label_misreads(
        misreads.plausible_receipts(inputs.receipts()), inputs.table("receipt_records")
    )
    dataset = materialize(
        project(
            labelled, "source_path", "receipt_id", "ingested_at", "misread", "signs"
        ),
        "misreads",
    )
    model = misreads.train(dataset.where(is_train))
    save_model(
        spark, model, f"{resolve_output_folder(spark, output_dir)}/misread_model"
    )
    return project(
        misreads.predict(model, dataset.where(~is_train)),
        "source_path",
        "receipt_id",
        "misread",
        "risk",
    )


def derive_category_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive keywords from manually assigned accounts and write them as a lookup table for the recommender."""
    records = Inputs(spark, data_dir).table("receipt_records")
    folder = resolve_output_folder(spark, output_dir)
    keyword_evidence = store(
        keywords.derive_keywords(records), folder, "keyword_evidence"
    )
    store(keyword_evidence.select("keyword", "category"), folder, "category_keywords")
    return keyword_evidence


def group_uncategorized_receipts(
    spark: SparkSession, data_dir: str, groups: int = 20
) -> DataFrame:
    """Cluster receipts needing manual categorization by their line items, so similar ones can be reviewed together."""
    uncategorized = (
        Inputs(spark, data_dir)
        .proposals(items=True)
        .where("proposal_status = 'needs_manual_categorization'")
    )
    return clusters.cluster_purchases(
        uncategorized, "source_path", "receipt_id", "book_id", groups=groups
    )
