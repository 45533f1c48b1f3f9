"""Export payloads for the ledger to import, and maintain the manual review queues."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import literal
from tillroll.operators.decisions import (
    decide,
    apply_decisions_to_history,
    validate_decisions,
)
from tillroll.operators.frames import extend, lookup, project
from tillroll.operators.merchants import merchant_history, merchant_history_rules
from tillroll.operators.receipts import MERCHANT_KEY
from tillroll.operators.review import review_queue
from tillroll.parallel import run_concurrently
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.scratch import materialize
from tillroll.sources.stored import StoredTable

_QUEUE_SCHEMA = (
    "receipt_id STRING, book_id STRING, queue_position BIGINT, source_path STRING, ingested_at TIMESTAMP, "
    "merchant STRING, receipt_date DATE, currency STRING, amount_cents BIGINT, categorization_account STRING, "
    "account_action STRING, payment_account STRING, book_shard STRING"
)


def export_payloads(payloads: DataFrame, key: str, folder: str) -> DataFrame:
    """Overwrite the JSON export with the rows that have no ``error`` and return it. Store rejected rows separately."""
    spark = payloads.sparkSession
    payloads = materialize(payloads, "payloads")
    valid_df = payloads.where("error IS NULL").select(key, "book_id", "payload")
    rejected_df = payloads.where("error IS NOT NULL").drop("payload")
    exported_df, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{folder}/payloads", file_format="json").replace(
            valid_df
        ),
        lambda: StoredTable(spark, f"{folder}/refused").replace(rejected_df),
    )
    return exported_df


def _build_shard_expr(book_id_expr: str) -> str:
    return f"concat('s', left(md5({book_id_expr}), 1))"


def store_review_queue(queue: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored review queue and return it.

    There are too many books to partition by ``book_id``. Books are hashed into 16 partitions and sorted within files,
    so that reading one book prunes the other partitions and uses row group statistics to skip other books.
    """
    sharded_df = extend(queue, book_shard=_build_shard_expr("book_id")).hint(
        "rebalance", "book_shard"
    )
    sorted_df = sharded_df.sortWithinPartitions(
        "book_shard", "book_id", "queue_position"
    )
    return (
        StoredTable(queue.sparkSession, path)
        .replace(sorted_df, partition_by=["book_shard"])
        .drop("book_shard")
    )


def read_book_queue(spark: SparkSession, path: str, book_id: str) -> DataFrame:
    """Read the stored review queue for one book, ordered by queue position."""
    book_literal = literal(book_id)
    book_queue = (
        StoredTable(spark, path, _QUEUE_SCHEMA)
        .read()
        .where(
            f"book_shard = {_build_shard_expr(book_literal)} AND book_id = {book_literal}"
        )
    )
    return book_queue.drop("book_shard").orderBy("queue_position")


def store_decisions(
    approvable: DataFrame,
    decisions: DataFrame,
    records: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply reviewers' decisions, and return each receipt with its status, queue position and merchant rule.

    Writes the remaining queue, decided receipts, invalid decisions, merchant history and merchant rules.
    All are derived only from the inputs, so the operation is idempotent. No chart of accounts is modified.
    """
    spark = approvable.sparkSession

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{folder}/{name}").replace(df)

    queued_receipts = materialize(approvable, "queued")
    validated_decisions = validate_decisions(decisions, queued_receipts, rules)
    decided_receipts, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            "decided_receipts",
            decide(queued_receipts, validated_decisions.where("reason IS NULL")),
        ),
        lambda: overwrite_table(
            "unusable_decisions", validated_decisions.where("reason IS NOT NULL")
        ),
    )
    history = apply_decisions_to_history(merchant_history(records), decided_receipts)
    pending_receipts = queued_receipts.join(decided_receipts, "receipt_id", "left_anti")
    merchant_rules, remaining_queue = run_concurrently(
        spark,
        lambda: overwrite_table(
            "merchant_rules",
            merchant_history_rules(overwrite_table("merchant_history", history)),
        ),
        lambda: store_review_queue(
            review_queue(pending_receipts), f"{folder}/review_queue"
        ),
    )
    receipts = decided_receipts.unionByName(remaining_queue, allowMissingColumns=True)
    return project(
        lookup(
            receipts,
            merchant_rules,
            {"book_id": "book_id", "merchant_key": MERCHANT_KEY},
        ),
        *("receipt_id", "book_id", "merchant", "amount_cents", "decision_id"),
        "nvl(verdict, 'pending') AS review_status",
        "final_account",
        "queue_position",
        rule_account="expense_account",
        rule_support="support",
    )
