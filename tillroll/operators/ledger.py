"""Ledger validation rules for receipts whose amounts are strings.

They are stricter than receipt validation: nothing is rounded, and negative amounts and blank merchants are rejected.
An invalid row gets an ``error`` and never fails the job. Inputs are given as column names or SQL expressions.
"""

from pyspark.sql import DataFrame

from tillroll.functions.accounts import is_expense, is_well_formed_expense
from tillroll.functions.money import (
    double_entry,
    has_fraction_of_cent,
    is_balanced,
    parse_cents,
)
from tillroll.functions.sql import (
    all_matching_labels,
    first_matching_label,
    is_in,
    struct,
)
from tillroll.functions.text import SEPARATOR_CONTROLS, WHITE_SPACE, is_blank, strip
from tillroll.operators.frames import compute_once, extend, project
from tillroll.operators.proposals import (
    ACCOUNT_FIELDS,
    CHOSEN_ACCOUNT,
    CHOSEN_ACTION,
    EXISTING,
    IS_READY_PROPOSAL,
    NEW,
    check_chosen_account,
)
from tillroll.operators.receipts import AMOUNTS, LACKS_LINE_TOTAL
from tillroll.rules import DEFAULT_RULES, Rules

# The ledger's error messages for rejected recommendations.
UNKNOWN_ACCOUNT = "existing account is not known to this book"
NOT_AN_EXPENSE = "receipt categorization account must be an expense account"
MALFORMED_ACCOUNT = "new account must be a non-empty Expenses hierarchy"
ACCOUNT_EXISTS = "suggested account already exists"
NO_DECISION = "recommendation is uncertain or uses an unknown decision"


def amounts_to_cents(df: DataFrame, value: str = "raw_value") -> DataFrame:
    """Parse an amount string into exact ``cents``, setting ``error`` if it is invalid."""
    parsed = compute_once(df, "_amount", parse_cents(value))
    return extend(parsed, cents="_amount.cents", error="_amount.error").drop("_amount")


def validate_amounts(
    records: DataFrame,
    subtotal: str = "subtotal",
    tax: str = "tax",
    total: str = "total",
    line_totals: str = "line_items.line_total",
) -> DataFrame:
    """Add the four amounts in cents, both reconciliation checks, ``valid`` and the first invalid amount's ``error``."""
    raw_amounts = (
        f"concat(array({subtotal}, {tax}, {total}), nvl({line_totals}, array()))"
    )
    parsed = compute_once(
        records,
        "_amounts",
        f"transform({raw_amounts}, written -> {parse_cents('written')})",
    )
    item_cents = "slice(_amounts.cents, 4, array_size(_amounts))"
    summed = extend(
        parsed,
        _item_sum=f"reduce({item_cents}, 0L, (so_far, cents) -> try_add(so_far, cents))",
    )
    with_error = compute_once(
        summed,
        "error",
        "coalesce(get(array_compact(_amounts.error), 0), IF(_item_sum IS NULL, 'too_large', NULL))",
    )
    cents_exprs = {
        "subtotal_cents": "_amounts[0].cents",
        "tax_cents": "_amounts[1].cents",
        "total_cents": "_amounts[2].cents",
        "line_items_total_cents": "_item_sum",
    }
    checked = extend(
        extend(
            with_error,
            **{
                name: f"IF(error IS NULL, {cents}, NULL)"
                for name, cents in cents_exprs.items()
            },
        ),
        # Amounts are non-negative here, so subtraction cannot overflow, whereas addition could.
        totals_reconcile="total_cents - tax_cents = subtotal_cents",
        line_items_reconcile="line_items_total_cents = subtotal_cents",
    )
    return extend(
        checked, valid="(totals_reconcile AND line_items_reconcile) IS TRUE"
    ).drop("_amounts", "_item_sum")


def validate_recommendations(
    recommendations: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate unpacked recommendations, adding ``account``, ``account_action``, ``valid`` and ``error``."""
    is_existing = f"decision = '{EXISTING}'"
    is_new = f"decision = '{NEW}'"
    errors = {
        NO_DECISION: f"{is_in('decision', ACCOUNT_FIELDS)} IS NOT TRUE",
        UNKNOWN_ACCOUNT: f"{is_existing} AND NOT chosen_account_known",
        NOT_AN_EXPENSE: f"{is_existing} AND NOT {is_expense('account', rules.expense_root)}",
        MALFORMED_ACCOUNT: f"{is_new} AND {is_well_formed_expense('account', rules.expense_root)} IS NOT TRUE",
        ACCOUNT_EXISTS: f"{is_new} AND chosen_account_known",
    }
    with_account = extend(
        check_chosen_account(recommendations, accounts), account=CHOSEN_ACCOUNT
    )
    with_error = extend(with_account, error=first_matching_label(errors)).drop(
        "chosen_account_known"
    )
    return extend(
        with_error,
        account_action=f"IF(error IS NULL, {CHOSEN_ACTION}, NULL)",
        valid="error IS NULL",
    )


def propose_expenses(
    records: DataFrame,
    merchant: str = "merchant",
    total: str = "total",
    expense_account: str = "expense_account",
    payment_account: str = "payment_account",
) -> DataFrame:
    """Add ``description``, ``postings``, ``balanced`` and ``error``. Only the total and merchant are validated."""
    trimmed_merchant = strip(merchant, WHITE_SPACE + SEPARATOR_CONTROLS)
    parsed = extend(
        compute_once(records, "_total", parse_cents(total)), _name=trimmed_merchant
    )
    with_error = extend(
        parsed, error="coalesce(_total.error, IF(_name <> '', NULL, 'blank_merchant'))"
    )
    proposed = extend(
        with_error,
        description="IF(error IS NULL, _name, NULL)",
        postings=f"IF(error IS NULL, {double_entry(expense_account, payment_account, '_total.cents')}, NULL)",
    )
    return extend(proposed, balanced=is_balanced("postings")).drop("_total", "_name")


def export_proposals(proposals: DataFrame, date: str = "purchase_date") -> DataFrame:
    """Add ``payload``, the proposal as a struct matching the ledger's import schema."""
    return extend(
        proposals,
        payload=struct(date=date, description="description", postings="postings"),
    )


def build_record_payloads(records: DataFrame) -> DataFrame:
    """Add ``payload`` and ``error`` to manually entered records. ``error`` is null only for exportable records."""
    validated = extend(
        validate_amounts(records),
        problem="coalesce(error, IF(valid, NULL, 'arithmetic_mismatch'))",
    )
    exported = export_proposals(propose_expenses(validated))
    return project(
        exported, *records.columns, "payload", error="coalesce(problem, error)"
    )


def build_proposal_payloads(
    approvable: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``payload`` to each approvable proposal, setting ``error`` if the ledger would reject it."""
    total = "string(amount_cents * 0.01)"
    proposed = propose_expenses(
        approvable, total=total, expense_account="categorization_account"
    )
    account_error = first_matching_label(
        {
            NOT_AN_EXPENSE: f"NOT {is_expense('categorization_account', rules.expense_root)}"
        }
    )
    exported = export_proposals(proposed, date="string(receipt_date)")
    return project(
        exported,
        *approvable.columns,
        "payload",
        error=f"coalesce(error, {account_error})",
    )


def find_receipt_conflicts(receipts: DataFrame) -> DataFrame:
    """Add ``conflicts``: the ledger rules that a freshly validated receipt violates, even if it passed validation."""
    raw_amounts = (f"string({amount.decoded}.value)" for amount in AMOUNTS)
    conflicts = {
        "negative_amount": "least(subtotal, tax, total, array_min(line_items.line_total)) < 0",
        "missing_line_total": LACKS_LINE_TOTAL,
        "fraction_of_cent": " OR ".join(map(has_fraction_of_cent, raw_amounts)),
        "blank_merchant": is_blank("merchant"),
    }
    return extend(receipts, conflicts=all_matching_labels(conflicts))


def find_ready_proposal_conflicts(
    proposals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ready proposal and conflict, from ``find_receipt_conflicts`` or the expense account check."""
    account_conflicts = {
        "not_an_expense_account": f"NOT {is_expense('categorization_account', rules.expense_root)}"
    }
    conflict = f"explode(concat(conflicts, {all_matching_labels(account_conflicts)})) AS conflict"
    return project(
        proposals.where(IS_READY_PROPOSAL),
        "source_path",
        conflict,
        "receipt_id",
        "book_id",
    )
