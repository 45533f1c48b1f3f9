"""Jobs that apply ledger rules to manually entered records and to recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import to_json
from tillroll.jobs.inputs import Inputs, resolve_output_folder
from tillroll.operators import ledger
from tillroll.operators.frames import extend, project
from tillroll.operators.proposals import build_proposals
from tillroll.operators.review import get_approvable_proposals
from tillroll.plans.handover import export_payloads
from tillroll.rules import DEFAULT_RULES, Rules


def amounts_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each manually entered record's subtotal, tax and total to exact cents, or report the conversion error."""
    records = Inputs(spark, data_dir).table("receipt_records")
    return ledger.amounts_to_cents(
        records.unpivot("record_id", ["subtotal", "tax", "total"], "field", "raw_value")
    )


def validate_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check in exact cents that each record's line items sum to its subtotal and subtotal plus tax equals its total."""
    return project(
        ledger.validate_amounts(Inputs(spark, data_dir).table("receipt_records")),
        "record_id",
        "subtotal_cents",
        "tax_cents",
        "total_cents",
        "line_items_total_cents",
        "totals_reconcile",
        "line_items_reconcile",
        "valid",
        "error",
    )


def validate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest recommendations, rejecting unknown or non-expense accounts and invalid new account names."""
    inputs = Inputs(spark, data_dir)
    validated = ledger.validate_recommendations(
        inputs.recommendations(), inputs.table("book_accounts")
    )
    return project(
        validated,
        "receipt_id",
        "book_id",
        "decision",
        "account",
        "account_action",
        "valid",
        "error",
    )


def propose_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two balanced postings for each manually entered record, or report its validation error."""
    proposals = ledger.propose_expenses(
        Inputs(spark, data_dir).table("receipt_records")
    )
    return project(
        proposals,
        "record_id",
        "purchase_date",
        "description",
        "postings",
        "balanced",
        "error",
    )


def export_ledger_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid records as JSON for ledger import, quarantine the rest, and return the exported payloads."""
    payloads = ledger.build_record_payloads(
        Inputs(spark, data_dir).table("receipt_records")
    )
    exported = export_payloads(
        payloads,
        "record_id",
        f"{resolve_output_folder(spark, output_dir)}/record_export",
    )
    return extend(exported, payload=to_json("payload", keep_nulls=True))


def export_ready_proposals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export deduplicated review-ready proposals as ledger drafts, and quarantine those that violate ledger rules."""
    approvable = get_approvable_proposals(Inputs(spark, data_dir, rules).proposals())
    payloads = ledger.build_proposal_payloads(approvable, rules)
    exported = export_payloads(
        payloads,
        "receipt_id",
        f"{resolve_output_folder(spark, output_dir)}/proposal_export",
    )
    return extend(exported, payload=to_json("payload", keep_nulls=True))


def ledger_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find proposals that are ready for review but violate the ledger's stricter rules."""
    inputs = Inputs(spark, data_dir)
    receipts = ledger.find_receipt_conflicts(inputs.receipts())
    return ledger.find_ready_proposal_conflicts(
        build_proposals(receipts, inputs.books(), inputs.recommendations())
    )
