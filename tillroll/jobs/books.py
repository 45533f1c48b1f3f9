"""Jobs for the book reference tables: settings, charts of accounts and receipt assignments."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs, resolve_output_folder, store
from tillroll.operators import books, merge
from tillroll.operators.frames import extend, project
from tillroll.operators.reports import compute_change_impact
from tillroll.plans.book_store import BookStore


def bootstrap_reference_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the namespace and landing folder, seed the three book tables, and return an overview of the books.

    The bootstrap runs a second time to verify that the stored tables match the seed data.
    """
    folder = resolve_output_folder(spark, output_dir)
    book_store = BookStore(
        spark,
        folder,
        namespace or f"receipts_{hashlib.sha256(folder.encode()).hexdigest()[:12]}",
    )
    seeds = Inputs(spark, data_dir).books()
    book_store.bootstrap(seeds)
    if changed_tables := book_store.bootstrap(seeds):
        raise RuntimeError(
            f"the seeds of {', '.join(changed_tables)} changed while they were being loaded"
        )
    return books.book_overview(book_store.read())


def _upsert(
    table_spec: merge.KeyedTable,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    base_df = inputs.table(table_spec.name)
    changes_df = inputs.table(table_spec.feed)
    merged_df = BookStore(spark, resolve_output_folder(spark, output_dir)).merge_feed(
        table_spec, changes_df, base_df
    )
    return merge.label_actions(merged_df, base_df, changes_df, table_spec)


def upsert_book_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the settings change feed into the stored table, and label each book as inserted, updated or kept."""
    return _upsert(merge.SETTINGS, spark, data_dir, output_dir).drop("previous")


def upsert_book_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the account change feed into the stored table, and label each account as inserted, updated or kept."""
    return _upsert(merge.ACCOUNTS, spark, data_dir, output_dir).drop("previous")


def upsert_receipt_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the assignment change feed into the stored table, and list each receipt with its previous book."""
    return project(
        _upsert(merge.ASSIGNMENTS, spark, data_dir, output_dir),
        *merge.ASSIGNMENTS.columns,
        previous_book_id="previous.book_id",
        action="IF(action = 'updated' AND book_id <> previous.book_id, 'moved', action)",
    )


def account_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each book's active accounts, which are the only accounts exposed to recommenders."""
    catalogs_df = books.build_account_catalogs(
        Inputs(spark, data_dir).table("book_accounts")
    )
    return extend(catalogs_df, account_count="array_size(available_accounts)")


def account_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every account version with its validity period (SCD Type 2) to support point-in-time queries."""
    inputs = Inputs(spark, data_dir)
    history_df = merge.account_history(
        inputs.table("book_accounts"), inputs.table("book_account_changes")
    )
    return store(history_df, output_dir, "account_history")


def book_setup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings and account errors that cause blocked or incorrect proposals, with affected receipt counts."""
    return books.audit_book_setup(Inputs(spark, data_dir).books())


def reference_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which proposals would change if the three pending change feeds were merged. Nothing is written."""
    inputs = Inputs(spark, data_dir)
    current_books = inputs.books()
    updated_books = merge.apply_all_changes(current_books, inputs.book_changes())
    return compute_change_impact(
        inputs.receipts(), current_books, updated_books, inputs.recommendations()
    )
