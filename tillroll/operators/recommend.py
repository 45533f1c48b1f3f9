"""Recommend an expense account for each valid receipt from its book's chart of accounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.accounts import is_expense, lineage
from tillroll.functions.replies import envelope
from tillroll.functions.sql import first_matching_label, literal, struct
from tillroll.operators.books import (
    HAS_CONTEXT,
    Books,
    build_account_catalogs,
    filter_active_accounts,
    attach_book,
    attach_book_context,
    render_catalogs,
    render_context,
)
from tillroll.operators.frames import (
    Salting,
    extend,
    last_per_key,
    lookup,
    project,
    summarize,
)
from tillroll.operators.ingest import LINEAGE
from tillroll.operators.proposals import (
    CONTEXT_COLUMNS,
    EXISTING,
    NEW,
    REPLY_KEY,
    REPLY_ORDER,
    UNCERTAIN,
)
from tillroll.operators.readers import (
    Reader,
    run_readers_with_fallback,
    needs_keys_only,
    prefilter_replies,
)
from tillroll.operators.receipts import HEADERS, PURCHASE_TOKENS, filter_valid_receipts
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.scratch import materialize
from tillroll.sources.stored import SUFFIX_COLUMN, StoredTable

# Limit on the catalog entries one task writes with its receipts, at roughly 200 bytes per entry.
CATALOG_ENTRIES_PER_TASK = 250_000


@dataclass(frozen=True)
class KeywordRecommender:
    """Recommends the category with the most keyword matches in the merchant and line items, breaking ties by name.

    The book's closest active expense account at or above that category is reused. If there is none, the category is
    suggested as a new account. Confidence scales from 0.80 to 1 with the top category's share of all keyword matches.
    """

    keywords: DataFrame
    rules: Rules = DEFAULT_RULES
    name: str = "keywords"

    def answer(
        self,
        context: DataFrame,
        pending_condition: str,
        accounts: DataFrame,
        receipts: DataFrame,
    ) -> DataFrame:
        with_category = context.join(self._winners(receipts), "source_path", "left")
        with_account = lookup(
            with_category,
            self._closest_accounts(accounts),
            {"book_id": "book_id", "category": "_winner"},
        )

        rationale = "format_string('%d of %d keyword matches point to %s.', _votes, _matches, _winner)"
        field_exprs = {
            "decision": first_matching_label(
                {UNCERTAIN: "_winner IS NULL", NEW: "_account IS NULL"},
                otherwise=EXISTING,
            ),
            "existing_account": "_account",
            "suggested_new_account": "IF(_account IS NULL, _winner, NULL)",
            "rationale": f"IF(_winner IS NULL, 'No keyword appears in the merchant or the items.', {rationale})",
        }
        score = "0.8D + 0.2D * nvl(try_divide(_votes, _matches), 0)"
        response = {
            name: struct(
                value=value, confidence_score=f"IF({value} IS NULL, NULL, {score})"
            )
            for name, value in field_exprs.items()
        }
        return extend(with_account, answer=envelope(struct(response))).drop(
            "_matches", "_winner", "_votes", "_account"
        )

    def stamp(self, context: DataFrame) -> DataFrame:
        """Add ``stamp``, a fingerprint of the rules and all keywords, as any keyword change can affect any answer."""
        digest = (
            self.keywords.select("keyword", "category")
            .distinct()
            .selectExpr("bit_xor(xxhash64(*))")
            .first()[0]
        )
        return extend(context, stamp=literal(f"{digest} {self.rules}"))

    def _winners(self, receipts: DataFrame) -> DataFrame:
        """Return the top category, its match count and the total match count for each file with a keyword match.

        Only paths and words are shuffled.
        """
        vocabulary = project(
            self.keywords, "category", keyword="lower(keyword)"
        ).distinct()
        tokens = project(
            receipts, "source_path", keyword=f"explode_outer({PURCHASE_TOKENS})"
        )
        matches = lookup(tokens, vocabulary, ["keyword"], "inner")
        matches_by_file = summarize(
            matches, ["source_path"], found="collect_list(category)"
        )
        sort_key = struct(
            rank="-array_size(filter(found, other -> other = name))", category="name"
        )
        top_categories = extend(
            matches_by_file,
            best=f"array_min(transform(array_distinct(found), name -> {sort_key}))",
        )
        return project(
            top_categories,
            "source_path",
            _winner="best.category",
            _votes="-best.rank",
            _matches="size(found)",
        )

    def _closest_accounts(self, accounts: DataFrame) -> DataFrame:
        """Return the deepest active expense account at or above each category, per book."""
        categories = self.keywords.select("category").distinct()
        ancestors = project(
            categories, "category", account_name=f"explode({lineage('category')})"
        )
        expense_accounts = filter_active_accounts(accounts).where(
            is_expense("account_name", self.rules.expense_root)
        )
        candidates = lookup(expense_accounts, ancestors, ["account_name"], "inner")
        return summarize(
            candidates, ["book_id", "category"], _account="max(account_name)"
        )


@dataclass(frozen=True)
class StoredRecommendations:
    """Looks up the latest stored reply from a hosted categorizer for each receipt and its assigned book."""

    replies: DataFrame
    name: str = "reply"
    keys_only = True

    def answer(
        self,
        context: DataFrame,
        pending_condition: str,
        accounts: DataFrame,
        receipts: DataFrame,
    ) -> DataFrame:
        latest_replies = last_per_key(
            prefilter_replies(self.replies, receipts, "receipt_id"),
            REPLY_KEY,
            REPLY_ORDER,
        )
        answers = project(
            latest_replies, *REPLY_KEY, answer="string(account_recommendation)"
        )
        return lookup(context, answers, REPLY_KEY, where=pending_condition)

    def stamp(self, context: DataFrame) -> DataFrame:
        """Add ``stamp``, a fingerprint that changes when a newer reply arrives, without reading reply payloads."""
        fingerprints = summarize(
            self.replies,
            REPLY_KEY,
            stamp=f"xxhash64(max(struct({', '.join(REPLY_ORDER)})))",
        )
        return lookup(context, fingerprints, REPLY_KEY)


def recommend_accounts(
    receipts: DataFrame,
    books: Books,
    recommenders: Sequence[Reader],
    beside: DataFrame | None = None,
    for_table: StoredTable | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per valid file with its ``account_recommendation`` and the input settings, catalog and text.

    Files with a ``context_error`` get no recommendation. Answers are computed on narrow rows and then joined to the
    purchase details once, so ``receipts`` is scanned more than once and should be materialized. Catalogs are joined
    last, after salting spreads books with many files and accounts across tasks in proportion to their output size.

    ``beside`` holds the valid files as returned by ``compute_recommendation_fingerprints``. Their book assignments are
    reused, and any extra columns are passed through to the result. Keys-only recommenders run directly on these rows
    and receive ``keys``, a materialized list of their ``receipt_id`` values, if provided, so that ``receipts`` is
    scanned only once.

    Embedding the catalog in every row takes space proportional to a book's files times its accounts. With
    ``for_table``, each catalog is stored once in that table and rows hold only a reference, which is resolved on read.
    """
    purchase_columns = (*(header.column for header in HEADERS), "line_items")
    valid_receipts = project(
        filter_valid_receipts(receipts), *LINEAGE, *purchase_columns
    )
    catalogs = render_catalogs(build_account_catalogs(books.accounts))
    if for_table is not None:
        books = books._replace(
            settings=books.settings.join(
                _store_catalogs(catalogs, for_table), "book_id", "full"
            )
        )

    def join_purchases(df: DataFrame) -> DataFrame:
        return valid_receipts.join(df, "source_path")

    files, extra_columns = valid_receipts, []
    if beside is not None:
        files = (
            beside
            if all(map(needs_keys_only, recommenders))
            else join_purchases(beside.drop("receipt_id"))
        )
        extra_columns = beside.drop("source_path", *REPLY_KEY).columns
    context = attach_book_context(files, books, has_book=beside is not None)
    answer_columns = {"source": "recommender", "into": "account_recommendation"}
    answered = run_readers_with_fallback(
        context,
        recommenders,
        books.accounts,
        valid_receipts,
        **answer_columns,
        where=HAS_CONTEXT,
        keys=keys,
    )

    selected_columns = (
        "source_path",
        *CONTEXT_COLUMNS,
        *answer_columns.values(),
        *extra_columns,
    )
    if for_table is None:
        salt_buckets = (
            f"ceil(sum(available_account_count) / {CATALOG_ENTRIES_PER_TASK})"
        )
        salting = Salting(
            "book_id", summarize(context, ["book_id"], _parts=salt_buckets)
        )
        enriched = salting.join(
            join_purchases(
                salting.salt(project(answered, *selected_columns), "source_path")
            ),
            catalogs,
            "left",
        )
    else:
        empty_accounts = (
            f"CAST(array() AS {dict(catalogs.dtypes)['available_accounts']})"
        )
        enriched = extend(
            join_purchases(project(answered, *selected_columns, SUFFIX_COLUMN)),
            available_accounts=f"nvl2({SUFFIX_COLUMN}, {empty_accounts}, NULL)",
            catalog_json=f"nvl2({SUFFIX_COLUMN}, '', NULL)",
        )
    leading_columns = (
        *LINEAGE,
        *CONTEXT_COLUMNS,
        "available_accounts",
        "recommendation_context",
    )
    return project(
        render_context(enriched),
        *leading_columns,
        f"* EXCEPT ({', '.join([*leading_columns, *purchase_columns])})",
    )


def _store_catalogs(catalogs: DataFrame, table: StoredTable) -> DataFrame:
    """Store rendered catalogs keyed by content hash, and return the hash for each book."""
    hashed_catalogs = materialize(
        extend(catalogs, **{SUFFIX_COLUMN: "unhex(left(sha2(catalog_json, 256), 32))"}),
        "catalogs",
    )
    table.keep_endings(
        project(
            hashed_catalogs,
            SUFFIX_COLUMN,
            "available_accounts",
            recommendation_context="catalog_json",
        )
    )
    return hashed_catalogs.select("book_id", SUFFIX_COLUMN)


def compute_recommendation_fingerprints(
    receipts: DataFrame,
    books: Books,
    recommenders: Sequence[Reader],
    *passthrough_columns: str,
) -> DataFrame:
    """Return each valid file's receipt, book and ``basis``, a hash of all inputs to its recommendation and proposal.

    The hash covers the receipt's ``revision``, its book with the settings and active accounts, the recommender names,
    and the ``stamp`` column from each recommender that defines a ``stamp`` method. ``passthrough_columns`` are
    retained from ``receipts``.
    """
    account_hash = "xxhash64(to_json(struct(account_name, account_type, description)))"
    chart_hashes = summarize(
        filter_active_accounts(books.accounts),
        ["book_id"],
        chart=f"bit_xor({account_hash})",
    )
    book_configs = books.settings.join(chart_hashes, "book_id", "full")
    config_hash = (
        "xxhash64(to_json(struct(account_policy, default_payment_account, chart)))"
    )
    files = project(
        filter_valid_receipts(receipts),
        "source_path",
        "receipt_id",
        "revision",
        *passthrough_columns,
    )
    context = lookup(
        attach_book(files, books.assignments),
        project(book_configs, "book_id", setup=config_hash),
        ["book_id"],
    )
    recommender_names = literal(
        repr([recommender.name for recommender in recommenders])
    )
    context = extend(
        context, basis=f"xxhash64(revision, book_id, setup, {recommender_names})"
    )
    for recommender in recommenders:
        if hasattr(recommender, "stamp"):
            context = extend(
                recommender.stamp(context), basis="xxhash64(basis, stamp)"
            ).drop("stamp")
    return context.select("source_path", *REPLY_KEY, "basis", *passthrough_columns)
