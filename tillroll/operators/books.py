"""Enrich receipts with their book, its settings and its chart of accounts. Joins never match rows across books."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.accounts import has_empty_segment, is_expense, lookalike_key
from tillroll.functions.sql import (
    all_matching_labels,
    first_matching_label,
    literal,
    is_in,
    struct,
    to_json,
)
from tillroll.operators.frames import extend, lookup, project, summarize
from tillroll.operators.ingest import filter_accepted_files
from tillroll.operators.receipts import HEADERS
from tillroll.rules import ACCOUNT_POLICIES, DEFAULT_RULES, Rules

HAS_CONTEXT = "context_error IS NULL"


class Books(NamedTuple):
    """The ledger's three reference tables, each with at most one row per key."""

    settings: DataFrame
    accounts: DataFrame
    assignments: DataFrame

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        settings_table: str,
        accounts_table: str,
        assignments_table: str,
    ) -> Self:
        """Load the current state of the three tables from the Spark catalog by name."""
        return cls(
            *map(spark.table, (settings_table, accounts_table, assignments_table))
        )


def filter_active_accounts(accounts: DataFrame) -> DataFrame:
    """Return the active accounts, which are eligible for recommendation and posting."""
    return accounts.where("active")


def build_account_catalogs(accounts: DataFrame) -> DataFrame:
    """Collect each book's active accounts into ``available_accounts``, sorted by name. Books with none are omitted.

    A catalog is a single array because the model receives it in full. Validation joins on individual accounts instead.
    """
    accounts_expr = "collect_list(struct(account_name, account_type, description))"
    return summarize(
        filter_active_accounts(accounts),
        ["book_id"],
        available_accounts=f"sort_array({accounts_expr})",
    )


def attach_book(receipts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``book_id``, which is null for an unassigned receipt."""
    return lookup(
        receipts, project(assignments, "receipt_id", "book_id"), ["receipt_id"]
    )


def attach_book_settings(receipts: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the account policy, the default payment account and any other per-book column of ``settings``."""
    return lookup(receipts, settings.drop("updated_at"), ["book_id"])


def render_catalogs(catalogs: DataFrame) -> DataFrame:
    """Add ``catalog_json``, so that a catalog is serialized once per book rather than once per receipt."""
    return extend(
        catalogs, catalog_json=to_json("available_accounts", keep_nulls=False)
    )


def attach_account_catalog(receipts: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Add the book's ``available_accounts`` and its JSON serialization, ``catalog_json``."""
    return lookup(receipts, render_catalogs(catalogs), ["book_id"])


def classify_context(context: DataFrame) -> DataFrame:
    """Add ``context_error``: the first missing prerequisite for recommending an account."""
    # Context errors, in order of precedence.
    error_conditions = {
        "missing_receipt_assignment": "book_id IS NULL",
        "missing_book_settings": "account_policy IS NULL OR default_payment_account IS NULL",
        "missing_book_accounts": "available_account_count IS NULL",
    }
    return extend(context, context_error=first_matching_label(error_conditions))


def build_book_profiles(books: Books) -> DataFrame:
    """Return the settings and ``available_account_count`` of each book that has settings or an active account."""
    account_counts = summarize(
        filter_active_accounts(books.accounts),
        ["book_id"],
        available_account_count="int(count(*))",
    )
    return books.settings.join(account_counts, "book_id", "full")


def attach_book_context(
    receipts: DataFrame, books: Books, *, has_book: bool = False
) -> DataFrame:
    """Add the book, its settings, its active account count and ``context_error``. No row is dropped or duplicated.

    Settings and account counts are joined first, so the receipts need only one join on ``book_id``. Set ``has_book``
    if ``attach_book`` has already been applied to the receipts.
    """
    with_book = receipts if has_book else attach_book(receipts, books.assignments)
    return classify_context(attach_book_settings(with_book, build_book_profiles(books)))


def render_context(context: DataFrame) -> DataFrame:
    """Add ``recommendation_context``, the exact text sent to the categorization model; null without a catalog."""
    receipt_expr = struct(
        {header.field: header.column for header in HEADERS}, line_items="line_items"
    )
    # Each section is a heading followed by one line of JSON.
    sections = {
        "Receipt data:": to_json(receipt_expr, keep_nulls=False),
        "Book settings:": to_json(
            "struct(account_policy, default_payment_account)", keep_nulls=False
        ),
        "Available accounts:": "catalog_json",
    }
    lines = ", ".join(
        f"{literal(heading)}, {body}" for heading, body in sections.items()
    )
    context_expr = f"IF(catalog_json IS NULL, NULL, concat_ws('\\n', {lines}))"
    return extend(context, recommendation_context=context_expr).drop("catalog_json")


def flag_active_account(
    df: DataFrame, accounts: DataFrame, account_expr: str, flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``: whether ``account_expr`` names an active account in the row's book."""
    active_accounts = project(
        filter_active_accounts(accounts),
        "book_id",
        "account_name",
        **{flag_col: "true"},
    )
    joined = lookup(
        df, active_accounts, {"book_id": "book_id", "account_name": account_expr}
    )
    return extend(joined, **{flag_col: f"{flag_col} IS NOT NULL"})


def check_payment_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``payment_account_known``: whether the default payment account is active in the book."""
    return flag_active_account(
        df, accounts, "default_payment_account", "payment_account_known"
    )


def audit_assignments(
    files: DataFrame, assignments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the accepted files whose receipt is not assigned to the book they were uploaded for."""
    uploads = project(
        filter_accepted_files(files, rules), "file_path", "receipt_id", "upload_book"
    )
    with_book = attach_book(uploads.where("upload_book IS NOT NULL"), assignments)
    return project(
        with_book.where("book_id IS DISTINCT FROM upload_book"),
        *uploads.columns,
        assigned_book="book_id",
        problem="IF(book_id IS NULL, 'unassigned', 'wrong_book')",
    )


def audit_book_setup(books: Books, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per book and problem in its settings or accounts, with the book's assigned receipt count."""
    spelling_stats = summarize(
        extend(books.accounts, spelling=lookalike_key("account_name")),
        ["book_id", "spelling"],
        names="count_if(active)",
        expenses=f"count_if(active AND {is_expense('account_name', rules.expense_root)})",
        malformed=f"count_if(active AND {has_empty_segment('account_name')})",
        mistyped="count_if(active AND account_type <> substring_index(account_name, ':', 1))",
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("names", "expenses", "malformed", "mistyped")
    }
    account_stats = summarize(
        spelling_stats, ["book_id"], **sum_exprs, most_alike="max(names)"
    )
    assignment_counts = summarize(books.assignments, ["book_id"], assigned="count(*)")
    settings = check_payment_account(books.settings, books.accounts)
    problem_conditions = {
        "no_settings": "account_policy IS NULL",
        "unknown_policy": f"NOT {is_in('account_policy', ACCOUNT_POLICIES)}",
        "bad_payment_account": "NOT payment_account_known",
        "no_active_accounts": "nvl(names, 0) = 0",
        "no_expense_accounts": "names > 0 AND expenses = 0",
        "malformed_name": "malformed > 0",
        "type_mismatch": "mistyped > 0",
        "lookalike_names": "most_alike > 1",
    }
    return project(
        settings.join(account_stats, "book_id", "full").join(
            assignment_counts, "book_id", "full"
        ),
        "book_id",
        problem=f"explode({all_matching_labels(problem_conditions)})",
        assigned_receipts="nvl(assigned, 0)",
    )


def book_overview(books: Books) -> DataFrame:
    """Return every book found in any of the three tables, with its settings and its account and receipt counts."""
    account_counts = summarize(
        books.accounts,
        ["book_id"],
        account_count="count(*)",
        active_account_count="count_if(active)",
    )
    assignment_counts = summarize(
        books.assignments, ["book_id"], assignment_count="count(*)"
    )
    settings = books.settings.drop("updated_at")
    return (
        settings.join(account_counts, "book_id", "full")
        .join(assignment_counts, "book_id", "full")
        .fillna(0)
    )
