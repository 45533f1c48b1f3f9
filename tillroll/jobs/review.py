"""Jobs for proposal reviewers. Every job counts duplicate receipts only once."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs, resolve_output_folder
from tillroll.operators import review
from tillroll.plans.handover import store_decisions, store_review_queue
from tillroll.rules import DEFAULT_RULES, Rules


def review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each book's queue of ready proposals, oldest first."""
    queue = review.review_queue(
        review.get_approvable_proposals(Inputs(spark, data_dir, rules).proposals())
    )
    return store_review_queue(
        queue, f"{resolve_output_folder(spark, output_dir)}/review_queue"
    )


def apply_review_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Remove reviewed receipts from the queue and update the merchant history and its rules from the decisions."""
    inputs = Inputs(spark, data_dir, rules)
    approvable = review.get_approvable_proposals(inputs.proposals())
    folder = resolve_output_folder(spark, output_dir)
    return store_decisions(
        approvable,
        inputs.table("review_decisions"),
        inputs.table("receipt_records"),
        folder,
        rules,
    )


def proposed_trial_balance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the monthly effect on each account of approving all ready proposals."""
    return review.compute_trial_balance(
        review.get_approvable_proposals(Inputs(spark, data_dir, rules).proposals())
    )


def spend_by_account_tree(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up each book's proposed spending through the account hierarchy."""
    return review.roll_up_spend_by_account(
        review.get_approvable_proposals(Inputs(spark, data_dir, rules).proposals())
    )


def top_merchants_per_book(
    spark: SparkSession, data_dir: str, count: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the merchants with the highest proposed spending in each book and currency."""
    return review.get_top_merchants(
        review.get_approvable_proposals(Inputs(spark, data_dir, rules).proposals()),
        count,
    )


def new_account_requests(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the accounts that ready proposals would create, each with the closest existing account in its book."""
    inputs = Inputs(spark, data_dir, rules)
    return review.summarize_new_account_requests(
        review.get_approvable_proposals(inputs.proposals()),
        inputs.table("book_accounts"),
    )


def account_policy_report(
    spark: SparkSession,
    data_dir: str,
    catch_all_account: str = "Expenses:Sundries",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report each book's policy and how often its ready proposals create an account or use the catch-all account."""
    inputs = Inputs(spark, data_dir, rules)
    approvable = review.get_approvable_proposals(inputs.proposals())
    return review.build_account_policy_report(
        approvable, inputs.table("book_settings"), catch_all_account
    )
