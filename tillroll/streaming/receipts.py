"""Streaming jobs for model replies: validate and count extractions, and build proposals from recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.books import Books
from tillroll.operators.frames import KeySet, project
from tillroll.operators.proposals import (
    CONTEXT_COLUMNS,
    PROPOSAL_COLUMNS,
    REPLY_KEY,
    REPLY_ORDER,
    apply_recommendations,
    build_proposals,
    get_latest_recommendations,
)
from tillroll.operators.receipts import (
    IS_READY,
    ITEM_AMOUNT,
    RECEIPT_COLUMNS,
    validate_receipts,
)
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.scratch import materialize
from tillroll.sources.stored import StoredTable
from tillroll.streaming.merged import MergedTable
from tillroll.streaming.runner import cached, for_each_batch, for_each_update

_COUNT_SCHEMA = "window_start TIMESTAMP, validation_status STRING, file_count BIGINT, lowest_confidence DOUBLE"

# The aggregation state is only a few rows per hour, regardless of input volume.
_COUNT_STATE_PARTITIONS = 4


def route_receipts(
    extractions: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Validate extractions, append each to the ``ready`` or ``blocked`` table, and return both tables by name."""
    routes = {"ready": IS_READY, "blocked": f"NOT {IS_READY}"}
    receipts = project(validate_receipts(extractions, rules), *RECEIPT_COLUMNS)
    tables = {
        route: StoredTable(
            extractions.sparkSession, f"{output_dir}/{route}", receipts.schema
        )
        for route in routes
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for route, condition in routes.items():
                tables[route].append(batch.where(condition), batch_id)

    for_each_batch(receipts, output_dir, process_batch)
    return {route: table.read() for route, table in tables.items()}


def maintain_status_counts(
    extractions: DataFrame,
    path: str,
    window_duration: str = "1 hour",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update and return a table of file counts and minimum confidence per time window and validation status."""
    keys = ["window_start", "validation_status"]
    # Counts only increase, so the highest count for a key is the latest and replays are idempotent.
    table = MergedTable.keeping_last(
        StoredTable(extractions.sparkSession, path, _COUNT_SCHEMA), keys, ["file_count"]
    )
    counts = (
        validate_receipts(extractions, rules, ITEM_AMOUNT)
        .groupBy(F.window("ingested_at", window_duration), "validation_status")
        .agg(
            F.count("*").alias("file_count"),
            F.min("minimum_header_confidence").alias("lowest_confidence"),
        )
        .selectExpr(
            "window.start AS window_start",
            "validation_status",
            "file_count",
            "lowest_confidence",
        )
    )
    for_each_update(
        counts, path, lambda updates, _: table.merge(updates), _COUNT_STATE_PARTITIONS
    )
    return table.stored.read()


def maintain_proposals(
    replies: DataFrame,
    receipts: DataFrame,
    books: Books,
    path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update and return a table with one proposal per ready file, built from the latest reply.

    The latest reply per receipt and book is stored even if no matching file exists yet. Each call first inserts new
    ready files, applying any replies that arrived before them. Each micro-batch rebuilds only the affected proposals.
    """
    spark = replies.sparkSession
    context_columns = (*RECEIPT_COLUMNS, *CONTEXT_COLUMNS, "payment_account_known")
    output_columns = (*PROPOSAL_COLUMNS, "payment_account_known", *REPLY_ORDER)
    keys = ["receipt_id", "source_path"]
    proposals = StoredTable(spark, path)
    latest_replies = MergedTable.keeping_last(
        StoredTable(spark, f"{path}_replies", replies.schema), REPLY_KEY, REPLY_ORDER
    )

    ready_files = project(receipts.where(IS_READY), *RECEIPT_COLUMNS)
    new_files = materialize(
        (
            ready_files.join(proposals.read(), keys, "left_anti")
            if proposals.version()
            else ready_files
        ),
        "ready",
    )
    new_receipt_ids = KeySet.of(new_files.select("receipt_id"))
    if new_receipt_ids.count or not proposals.version():
        existing_recommendations = get_latest_recommendations(
            latest_replies.stored.read(new_receipt_ids.narrow)
        )
        filtered_books = books._replace(
            assignments=new_receipt_ids.narrow(books.assignments)
        )
        proposals.patch(
            project(
                build_proposals(
                    new_files, filtered_books, existing_recommendations, rules
                ),
                *output_columns,
            ),
            keys,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if proposals.has_batch(batch_id):
            return
        latest_replies.merge(batch, batch_id)
        batch_receipt_ids = KeySet.of(batch.select("receipt_id"))
        affected_files = project(
            proposals.read(batch_receipt_ids.narrow), *context_columns
        )
        recommendations = get_latest_recommendations(
            latest_replies.stored.read(batch_receipt_ids.select)
        )
        updated_proposals = apply_recommendations(
            affected_files, recommendations, books.accounts, rules
        )
        proposals.patch(project(updated_proposals, *output_columns), keys, batch_id)

    for_each_batch(replies, path, process_batch)
    return proposals.read()
