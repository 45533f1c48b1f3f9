"""Predict an expense account from a book's chart of accounts, using naive Bayes on purchase tokens.

Candidate accounts differ by book, and the set of account names across books is unbounded. The model therefore has no
fixed classes. It consists of three count-based tables, built with aggregations and applied with joins.
"""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.accounts import is_expense
from tillroll.functions.text import words
from tillroll.operators.books import filter_active_accounts
from tillroll.operators.frames import (
    Salting,
    extend,
    first_per_key,
    lookup,
    project,
    summarize,
)
from tillroll.operators.receipts import MERCHANT_KEY, PURCHASE_TOKENS
from tillroll.parallel import run_concurrently
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.scratch import materialize
from tillroll.sources.stored import StoredTable

# Term count at which an account's own term distribution has the same weight as the global distribution.
TERM_SMOOTHING = 100
# Record count at which a book's own account preferences have the same weight as the global preferences.
PREFERENCE_SMOOTHING = 10
# An account that has never been a candidate is assumed to be selected once in this many records.
UNSEEN_ACCOUNT_ODDS = 20
# Terms within a purchase are strongly correlated, so scores are divided by this value before the softmax.
TEMPERATURE = 3

FEW_ACCOUNTS, PAIRS_PER_TASK = 16, 1_000_000

# Append a (book, merchant) term to the purchase tokens so the model can learn book-specific accounts for a merchant.
_TERMS = f"array_append({PURCHASE_TOKENS}, concat_ws('/', '', book_id, {MERCHANT_KEY}))"


def _to_decimal(expr: str) -> str:
    """Cast to decimal so that sums are independent of row order, unlike sums of doubles."""
    return f"CAST({expr} AS DECIMAL(12,6))"


class AccountModel(NamedTuple):
    """Term weights (``terms``), account statistics (``accounts``) and per-book selection counts (``habits``)."""

    terms: DataFrame
    accounts: DataFrame
    habits: DataFrame

    def save(self, folder: str) -> Self:
        """Save the model and return a copy backed by the saved tables."""
        spark = self.terms.sparkSession
        tables = [
            (StoredTable(spark, f"{folder}/{name}"), df)
            for name, df in self._asdict().items()
        ]
        return self._make(
            run_concurrently(
                spark, *(partial(table.replace, df) for table, df in tables)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model."""
        return cls._make(
            StoredTable(spark, f"{folder}/{name}").read() for name in cls._fields
        )


def _candidates(accounts: DataFrame, rules: Rules) -> DataFrame:
    return filter_active_accounts(accounts).where(
        is_expense("account_name", rules.expense_root)
    )


def train(
    records: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> AccountModel:
    """Train on records with an ``expense_account``. Each account's name and description form one extra example."""
    examples = records.withColumnRenamed("expense_account", "account_name").where(
        "account_name IS NOT NULL"
    )
    candidates = _candidates(accounts, rules)
    seed_terms = project(
        candidates,
        "account_name",
        term=f"explode({words('account_name', 'description')})",
    ).distinct()
    occurrences = project(examples, "account_name", term=f"explode({_TERMS})").union(
        seed_terms
    )
    term_counts = materialize(
        summarize(occurrences, ["term", "account_name"], uses="count(*)"), "term-counts"
    )
    total_count = term_counts.selectExpr("nvl(sum(uses), 0)").first()[0]

    # Add one to each term's total, so a term seen once is weaker evidence than one seen a hundred times.
    lift = f"log1p(uses / (term_uses + 1) * {total_count:d} / {TERM_SMOOTHING})"
    term_stats = lookup(
        term_counts, summarize(term_counts, ["term"], term_uses="sum(uses)"), ["term"]
    )

    selections = summarize(
        examples.where("book_id IS NOT NULL"),
        ["book_id", "account_name"],
        chosen="count(*)",
    )
    exposures = lookup(
        candidates,
        summarize(selections, ["book_id"], offered="sum(chosen)"),
        ["book_id"],
        "inner",
    )
    popularity = summarize(
        exposures.join(selections, ["book_id", "account_name"], "left"),
        ["account_name"],
        popularity=f"(nvl(sum(chosen), 0) + 1) / (sum(offered) + {UNSEEN_ACCOUNT_ODDS})",
    )
    penalties = summarize(
        term_counts, ["account_name"], dilution=f"-log1p(sum(uses) / {TERM_SMOOTHING})"
    )
    return AccountModel(
        terms=project(term_stats, "term", "account_name", weight=_to_decimal(lift)),
        accounts=penalties.join(popularity, "account_name", "left"),
        habits=selections,
    )


def _candidate_profiles(
    model: AccountModel, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Return each book's candidate accounts with their log ``prior`` and per-term score penalty (``dilution``)."""
    candidates = project(_candidates(accounts, rules), "book_id", "account_name")
    return project(
        lookup(candidates, model.accounts, ["account_name"]).join(
            model.habits, candidates.columns, "left"
        ),
        *candidates.columns,
        prior=f"log(nvl(chosen, 0) + {PREFERENCE_SMOOTHING} * nvl(popularity, 1 / {UNSEEN_ACCOUNT_ODDS}))",
        dilution="nvl(dilution, 0)",
    )


def join_with_charts(
    df: DataFrame, charts: DataFrame, salt_by: str, pairs_per_task: int
) -> DataFrame:
    """Join each row to every account in its book, salting to avoid skew because both sides grow with book size."""
    chart_sizes = summarize(charts, ["book_id"], chart="count(*)")
    sizes = summarize(df, ["book_id"], rows="count(*)").join(chart_sizes, "book_id")
    salting = Salting(
        "book_id",
        project(sizes, "book_id", _parts=f"ceil(rows * chart / {pairs_per_task:d})"),
    )
    return salting.join(salting.salt(df, salt_by), charts, "inner")


def _term_weights_by_book(
    book_terms: DataFrame, profiles: DataFrame, weights: DataFrame
) -> DataFrame:
    """For each term used in a book, return the book's matching accounts with their term weight and profile.

    Most terms map to few accounts globally and are joined on the term first. Only the remaining terms are joined to
    the book's full chart of accounts.
    """
    is_rare = f"reach <= {FEW_ACCOUNTS}"
    rare_pairs = lookup(book_terms.where(is_rare), weights, ["term"], "inner")
    common_pairs = join_with_charts(
        book_terms.where(f"NOT {is_rare}"), profiles, "term", PAIRS_PER_TASK
    )
    rare_weights = lookup(rare_pairs, profiles, ["book_id", "account_name"], "inner")
    return rare_weights.unionByName(
        lookup(common_pairs, weights, ["term", "account_name"], "inner")
    ).drop("reach")


def predict(
    model: AccountModel,
    records: DataFrame,
    accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each record's most likely active expense account and a confidence; both are null if its book has none.

    Records are not joined to the full chart of accounts. Term weights are never negative, so the best account either
    matches one of the record's terms or has the book's highest baseline score before term weights are added.
    """
    record_keys = ["record_id", "book_id", "term_count"]
    base_score = "prior + term_count * dilution"

    terms = project(records, "record_id", "book_id", term=f"explode({_TERMS})")
    vocabulary = summarize(model.terms, ["term"], reach="count(*)")
    with_counts = extend(
        lookup(terms, vocabulary, ["term"]),
        term_count="count(reach) OVER (PARTITION BY record_id)",
    )
    record_terms, profiles = run_concurrently(
        records.sparkSession,
        partial(materialize, with_counts, "terms"),
        partial(materialize, _candidate_profiles(model, accounts, rules), "profiles"),
    )

    # Compute the baseline accounts and term weights per book rather than per record.
    term_counts = record_terms.select("book_id", "term_count").distinct()
    baselines = join_with_charts(term_counts, profiles, "term_count", PAIRS_PER_TASK)
    best_baselines = first_per_key(
        baselines, ["book_id", "term_count"], [f"-({base_score})", "account_name"]
    )
    weights = _term_weights_by_book(
        record_terms.select("book_id", "term", "reach").distinct(),
        profiles,
        model.terms,
    )

    term_matches = lookup(record_terms, weights, ["book_id", "term"], "inner")
    fallbacks = lookup(
        record_terms.select(*record_keys).distinct(),
        best_baselines,
        ["book_id", "term_count"],
    )
    scored = summarize(
        term_matches.unionByName(fallbacks, allowMissingColumns=True),
        [*record_keys, "account_name"],
        score=f"max({base_score}) + nvl(sum(weight), 0)",
    )
    return summarize(
        extend(
            scored,
            odds=f"exp((score - max(score) OVER (PARTITION BY record_id)) / {TEMPERATURE})",
        ),
        ["record_id", "book_id"],
        predicted_account="min_by(account_name, struct(-score, account_name))",
        confidence=f"1D / sum({_to_decimal('odds')})",
    )
