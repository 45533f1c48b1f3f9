"""Validate reviewer decisions and apply them to queued receipts and the merchant history."""

from pyspark.sql import DataFrame

from tillroll.functions.accounts import is_well_formed_expense
from tillroll.functions.sql import first_matching_label, is_in
from tillroll.operators.frames import extend, last_per_key, lookup, project
from tillroll.rules import DEFAULT_RULES, Rules

APPROVED = "approved"
CORRECTED = "corrected"
REJECTED = "rejected"


def validate_decisions(
    decisions: DataFrame, review_queue: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each decision once, with the ``reason`` why it cannot be used; null for a usable one."""
    is_well_formed = is_well_formed_expense("corrected_account", rules.expense_root)
    # Validation errors, in order of precedence.
    error_conditions = {
        "not_in_queue": "queue_book IS NULL",
        "wrong_book": "book_id IS DISTINCT FROM queue_book",
        "unknown_verdict": f"{is_in('verdict', (APPROVED, CORRECTED, REJECTED))} IS NOT TRUE",
        "malformed_account": f"verdict = '{CORRECTED}' AND {is_well_formed} IS NOT TRUE",
    }
    joined = lookup(
        decisions.distinct(),
        project(review_queue, "receipt_id", queue_book="book_id"),
        ["receipt_id"],
    )
    return extend(joined, reason=first_matching_label(error_conditions)).drop(
        "queue_book"
    )


def decide(review_queue: DataFrame, valid_decisions: DataFrame) -> DataFrame:
    """Join queued receipts to their latest decision and derive ``final_account``. Undecided receipts are dropped."""
    decisions = valid_decisions.select(
        "receipt_id", "decision_id", "decided_at", "verdict", "corrected_account"
    )
    latest_decisions = last_per_key(
        decisions, ["receipt_id"], ["decided_at", "decision_id"]
    )
    when_clauses = f"WHEN '{APPROVED}' THEN categorization_account WHEN '{CORRECTED}' THEN corrected_account"
    return extend(
        review_queue.join(latest_decisions, "receipt_id"),
        final_account=f"CASE verdict {when_clauses} END",
    )


def apply_decisions_to_history(
    history: DataFrame, reviewed_receipts: DataFrame
) -> DataFrame:
    """Upsert approved and corrected receipts into the merchant history by ``receipt_id``."""
    accepted = reviewed_receipts.where("final_account IS NOT NULL")
    updates = project(
        accepted, "receipt_id", "book_id", "merchant", expense_account="final_account"
    )
    return lookup(
        history, updates.select("receipt_id"), ["receipt_id"], "left_anti"
    ).unionByName(updates)
