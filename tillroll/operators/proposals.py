"""Build balanced two-posting proposals from model recommendations.

Model output is untrusted: every account is validated against the book's current chart of accounts. A proposal is at
most marked ready for review. Nothing is posted, and no chart is modified.
"""

from pyspark.sql import DataFrame

from tillroll.functions.accounts import is_expense, is_well_formed_expense
from tillroll.functions.money import double_entry, is_balanced, to_cents
from tillroll.functions.replies import lowest_confidence, read_confidence
from tillroll.functions.sql import first_matching_label, literal, is_in
from tillroll.operators.books import (
    HAS_CONTEXT,
    Books,
    attach_book_settings,
    build_book_profiles,
    check_payment_account,
    classify_context,
    flag_active_account,
)
from tillroll.operators.frames import decode_json, extend, last_per_key, lookup, project
from tillroll.operators.receipts import IS_READY, RECEIPT_COLUMNS, filter_valid_receipts
from tillroll.rules import DEFAULT_RULES, READY, Rules

# The three decisions that a recommender can return.
EXISTING = "existing_account"
NEW = "new_account"
UNCERTAIN = "uncertain"

# For each decision that specifies an account: the response field that holds it, and the action taken on approval.
ACCOUNT_FIELDS = {EXISTING: "existing_account", NEW: "suggested_new_account"}
ACCOUNT_ACTIONS = {EXISTING: "reuse", NEW: "create"}

_SCORED_FIELDS = ("decision", *ACCOUNT_FIELDS.values())

REPLY_KEY = ("receipt_id", "book_id")
REPLY_ORDER = ("replied_at", "reply_id")

CONTEXT_COLUMNS = (
    "book_id",
    "account_policy",
    "default_payment_account",
    "available_account_count",
    "context_error",
)
RECOMMENDATION_COLUMNS = (
    "recommendation_error",
    *(column for field in _SCORED_FIELDS for column in (field, f"{field}_confidence")),
    "rationale",
)
RESOLUTION_COLUMNS = (
    "categorization_account",
    "account_action",
    "recommendation_confidence",
)
POSTING_COLUMNS = (
    "amount_cents",
    "proposed_postings",
    "proposal_balanced",
    "proposal_status",
)
PROPOSAL_ONLY_COLUMNS = (
    *CONTEXT_COLUMNS,
    *RECOMMENDATION_COLUMNS,
    *RESOLUTION_COLUMNS,
    *POSTING_COLUMNS,
)
PROPOSAL_COLUMNS = (*RECEIPT_COLUMNS, *PROPOSAL_ONLY_COLUMNS)

IS_READY_PROPOSAL = f"proposal_status = '{READY}'"


def _case_by_decision(values: dict[str, str]) -> str:
    return f"CASE decision {' '.join(f'WHEN {literal(key)} THEN {value}' for key, value in values.items())} END"


CHOSEN_ACCOUNT = _case_by_decision(ACCOUNT_FIELDS)
CHOSEN_ACTION = _case_by_decision(
    {decision: literal(action) for decision, action in ACCOUNT_ACTIONS.items()}
)


def unpack_recommendations(recommendations: DataFrame) -> DataFrame:
    """Flatten the ``account_recommendation`` envelope into ``RECOMMENDATION_COLUMNS``, leaving values unchanged."""
    scored_schema = ", ".join(
        f"{field}: STRUCT<value: STRING, confidence_score: DOUBLE>"
        for field in _SCORED_FIELDS
    )
    schema = f"error_message: STRING, response: STRUCT<{scored_schema}, rationale: STRUCT<value: STRING>>"
    columns = {"recommendation_error": "_reply.error_message"}
    for field in _SCORED_FIELDS:
        columns[field] = f"_reply.response.{field}.value"
        columns[f"{field}_confidence"] = read_confidence(f"_reply.response.{field}")
    columns["rationale"] = "_reply.response.rationale.value"
    decoded = decode_json(recommendations, "_reply", "account_recommendation", schema)
    return extend(decoded, **columns).drop("_reply", "account_recommendation")


def recommendation_confidence(recommendations: DataFrame) -> DataFrame:
    """Add ``recommendation_confidence``: the lower of the decision's score and the chosen account's score."""
    account_score = _case_by_decision(
        {decision: f"{field}_confidence" for decision, field in ACCOUNT_FIELDS.items()}
    )
    return extend(
        recommendations,
        recommendation_confidence=lowest_confidence(
            "decision_confidence", account_score
        ),
    )


def get_latest_recommendations(
    replies: DataFrame, *, rationale: bool = True
) -> DataFrame:
    """Return the latest unpacked reply for each receipt and book, even if that reply failed.

    Rationales can be long; pass ``rationale=False`` to drop them before the shuffle.
    """
    unpacked = unpack_recommendations(replies)
    latest = last_per_key(
        unpacked if rationale else unpacked.drop("rationale"), REPLY_KEY, REPLY_ORDER
    )
    return recommendation_confidence(latest)


def check_chosen_account(recommendations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``chosen_account_known``: whether the chosen account is active in the book.

    A reused account must be known and a new one must not, so one join serves both checks.
    """
    return flag_active_account(
        recommendations, accounts, CHOSEN_ACCOUNT, "chosen_account_known"
    )


def resolve_account(checked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``categorization_account``: a known account to reuse or a well-formed new expense account, else null."""
    can_create = f"NOT chosen_account_known AND {is_well_formed_expense('suggested_new_account', rules.expense_root)}"
    is_valid = _case_by_decision({EXISTING: "chosen_account_known", NEW: can_create})
    return extend(
        checked, categorization_account=f"IF({is_valid}, {CHOSEN_ACCOUNT}, NULL)"
    )


def resolve_account_action(resolved: DataFrame) -> DataFrame:
    """Add ``account_action``: ``reuse`` or ``create`` where an account was accepted."""
    return extend(
        resolved,
        account_action=f"IF(categorization_account IS NULL, NULL, {CHOSEN_ACTION})",
    )


def resolve_accounts(
    recommendations: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each unpacked recommendation's account and action against the current chart of accounts."""
    return resolve_account_action(
        resolve_account(check_chosen_account(recommendations, accounts), rules)
    )


def total_in_cents(receipts: DataFrame) -> DataFrame:
    """Add ``amount_cents``: the total times 100, regardless of currency."""
    return extend(receipts, amount_cents=to_cents("total"))


def build_postings(checked: DataFrame) -> DataFrame:
    """Add ``proposed_postings`` where both accounts are valid, regardless of the final proposal status."""
    postings = double_entry(
        "categorization_account", "default_payment_account", "amount_cents"
    )
    has_valid_accounts = "payment_account_known AND categorization_account IS NOT NULL"
    return extend(
        checked, proposed_postings=f"IF({has_valid_accounts}, {postings}, NULL)"
    )


def check_proposal_balance(proposals: DataFrame) -> DataFrame:
    """Add ``proposal_balanced``: whether postings exist and sum to zero."""
    return extend(proposals, proposal_balanced=is_balanced("proposed_postings"))


def proposal_status(rules: Rules = DEFAULT_RULES) -> str:
    """Return a SQL expression for a proposal's first blocking status, or ``ready_for_review`` if there is none."""
    decision = f"nvl(decision, '{UNCERTAIN}')"
    is_unresolved = "categorization_account IS NULL"
    if rules.strict:
        is_undecided = f"NOT {is_in(decision, ACCOUNT_FIELDS)}"
        is_invalid_existing = f"({is_unresolved} OR NOT {is_expense('categorization_account', rules.expense_root)})"
        is_invalid_new = is_unresolved
    else:
        is_undecided = f"{decision} = '{UNCERTAIN}'"
        is_invalid_existing = is_unresolved
        is_invalid_new = f"{is_unresolved} AND suggested_new_account IS NOT NULL"
    # Blocking statuses, in order of precedence. A context error overrides all of them.
    blocking_statuses = {
        "recommendation_error": "recommendation_error IS NOT NULL",
        "needs_manual_categorization": is_undecided,
        "invalid_payment_account": "NOT payment_account_known",
        "invalid_existing_account": f"decision = '{EXISTING}' AND {is_invalid_existing}",
        "invalid_new_account": f"decision = '{NEW}' AND {is_invalid_new}",
        "low_confidence": f"recommendation_confidence < {literal(rules.confidence_threshold)}",
        "unbalanced_proposal": "NOT proposal_balanced",
    }
    return f"coalesce(context_error, {first_matching_label(blocking_statuses, otherwise=READY)})"


def classify_proposals(checked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``proposal_status``. Postings can exist under any status, so consumers must filter on it."""
    return extend(checked, proposal_status=proposal_status(rules))


def _finish_proposals(resolved: DataFrame, rules: Rules) -> DataFrame:
    return (
        extend(resolved, recommendation_confidence="nvl(recommendation_confidence, 0D)")
        .transform(total_in_cents)
        .transform(build_postings)
        .transform(check_proposal_balance)
        .transform(classify_proposals, rules)
    )


def join_recommendations(receipts: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join ready files to their recommendations on ``source_path``, so duplicate receipts do not fan out."""
    receipt_columns = set(receipts.columns) - {"source_path"}
    return filter_valid_receipts(receipts).join(
        recommendations.drop(*receipt_columns), "source_path"
    )


def propose_from_recommendations(
    receipts: DataFrame,
    recommendations: DataFrame,
    accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *extra_columns: str,
) -> DataFrame:
    """Build one proposal per recommendation, validated against the current chart, passing ``extra_columns`` through."""
    replies = project(
        recommendations,
        "source_path",
        *CONTEXT_COLUMNS,
        "account_recommendation",
        *extra_columns,
    )
    resolved = resolve_accounts(
        recommendation_confidence(unpack_recommendations(replies)), accounts, rules
    )
    return _finish_proposals(
        join_recommendations(receipts, check_payment_account(resolved, accounts)), rules
    )


def _attach_proposals(
    receipts: DataFrame, books: Books, recommendations: DataFrame, rules: Rules
) -> DataFrame:
    """Add proposals using the recommendation for each file's receipt and assigned book, if its context is complete.

    The lookups run on the narrow assignments table, so the files and their line items are shuffled only once.
    """
    profiles = build_book_profiles(
        books._replace(settings=check_payment_account(books.settings, books.accounts))
    )
    assigned = classify_context(
        attach_book_settings(project(books.assignments, *REPLY_KEY), profiles)
    )
    resolved = lookup(
        assigned,
        resolve_accounts(recommendations, books.accounts, rules),
        REPLY_KEY,
        where=HAS_CONTEXT,
    )
    return _finish_proposals(
        classify_context(lookup(receipts, resolved, ["receipt_id"])), rules
    )


def apply_recommendations(
    context: DataFrame,
    recommendations: DataFrame,
    accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild proposals for the files that match one of the latest ``recommendations``.

    ``context`` has the files with the ``CONTEXT_COLUMNS`` and ``payment_account_known`` of their earlier proposals.
    """
    resolved = resolve_accounts(recommendations, accounts, rules)
    return _finish_proposals(
        lookup(context, resolved, REPLY_KEY, "inner", where=HAS_CONTEXT), rules
    )


def build_proposals(
    receipts: DataFrame,
    books: Books,
    recommendations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One proposal per ready file, given the rows of ``current_recommendations``."""
    return _attach_proposals(
        filter_valid_receipts(receipts), books, recommendations, rules
    )


def build_receipt_outcomes(
    receipts: DataFrame,
    books: Books,
    recommendations: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every file with its ``assigned_book`` and proposal. Proposal columns are null for blocked receipts.

    Blocked files are processed in the same pass, so receipts are decoded once and no self-join is needed.
    """
    proposed = _attach_proposals(receipts, books, recommendations, rules)
    masked = {
        name: f"IF({IS_READY}, {name}, NULL)"
        for name in proposed.columns
        if name in PROPOSAL_ONLY_COLUMNS
    }
    return extend(proposed, assigned_book="book_id", **masked)
