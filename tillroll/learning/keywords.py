"""Derive keywords for the rule-based recommender from user-selected accounts."""

from pyspark.sql import DataFrame

from tillroll.functions.accounts import is_expense
from tillroll.functions.sql import literal
from tillroll.operators.frames import extend, most_common
from tillroll.operators.receipts import PURCHASE_TOKENS
from tillroll.operators.records import get_latest_records
from tillroll.rules import DEFAULT_RULES, Rules


def derive_keywords(
    records: DataFrame,
    min_support: int = 3,
    min_share: float = 0.25,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return keywords whose most frequent expense account (``category``) meets ``min_support`` and ``min_share``."""
    latest_records = get_latest_records(
        records, category="expense_account", words=PURCHASE_TOKENS
    )
    occurrences = extend(
        latest_records.where(is_expense("category", rules.expense_root)),
        keyword="explode(words)",
    )
    candidates = most_common(occurrences, ["keyword"], "category")
    return candidates.where(
        f"support >= {min_support:d} AND share >= {literal(min_share)}"
    )
