"""Pre-approval reports for bookkeepers: the queue of ready proposals and the effect of approving them all."""

from pyspark.sql import DataFrame

from tillroll.functions.accounts import depth, lineage, lookalike_key
from tillroll.functions.money import double_entry, sum_cents
from tillroll.functions.sql import literal
from tillroll.operators.books import filter_active_accounts
from tillroll.operators.frames import extend, lookup, project, summarize, top_per_key
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.proposals import IS_READY_PROPOSAL
from tillroll.operators.receipts import MERCHANT_KEY, deduplicate_receipts


def get_approvable_proposals(proposals: DataFrame) -> DataFrame:
    """Return the ready proposals, deduplicated by receipt so that a file uploaded twice is not posted twice."""
    receipt_columns = (
        "receipt_id",
        "book_id",
        "source_path",
        "ingested_at",
        "merchant",
        "receipt_date",
        "currency",
    )
    posting_columns = (
        "amount_cents",
        "categorization_account",
        "account_action",
        "default_payment_account AS payment_account",
    )
    return deduplicate_receipts(
        project(proposals.where(IS_READY_PROPOSAL), *receipt_columns, *posting_columns)
    )


def review_queue(approvable: DataFrame) -> DataFrame:
    """Add a 1-based ``queue_position`` within each book, oldest first."""
    queues = OrderedGroups.of(
        approvable, ["book_id"], ["ingested_at", "receipt_id"]
    ).with_before("ahead", "sum", "1L")
    remaining_columns = "* EXCEPT (receipt_id, book_id, ahead)"
    return project(
        queues.rows,
        "receipt_id",
        "book_id",
        "ahead + 1 AS queue_position",
        remaining_columns,
    )


def compute_trial_balance(approvable: DataFrame) -> DataFrame:
    """Compute debits, credits and running balance per book, currency, account and month, never mixing currencies."""
    postings_expr = double_entry(
        "categorization_account", "payment_account", "amount_cents"
    )
    monthly_totals = summarize(
        project(
            approvable,
            "book_id",
            "currency",
            f"inline({postings_expr})",
            posting_month="trunc(receipt_date, 'MONTH')",
        ),
        ["book_id", "currency", "account", "posting_month"],
        posting_count="count(*)",
        debit_cents=sum_cents("greatest(amount, 0)"),
        credit_cents=sum_cents("greatest(-amount, 0)"),
        net_cents=sum_cents("amount"),
    )
    # After aggregation each account has one row per month, so window partitions are bounded by the number of months.
    running_window = (
        "OVER (PARTITION BY book_id, currency, account ORDER BY posting_month)"
    )
    return extend(monthly_totals, running_cents=sum_cents("net_cents", running_window))


def roll_up_spend_by_account(approvable: DataFrame) -> DataFrame:
    """Roll up spending to each account and all of its ancestors, per book and currency."""
    account_totals = summarize(
        approvable,
        ["book_id", "currency", "categorization_account"],
        receipts="count(*)",
        cents="sum(CAST(amount_cents AS DECIMAL(19,0)))",
    )
    rollup = summarize(
        extend(account_totals, account=f"explode({lineage('categorization_account')})"),
        ["book_id", "currency", "account"],
        own_cents=sum_cents("IF(account = categorization_account, cents, 0)"),
        total_cents=sum_cents("cents"),
        receipt_count="sum(receipts)",
    )
    metric_columns = ("own_cents", "total_cents", "receipt_count")
    return project(
        rollup,
        "book_id",
        "currency",
        "account",
        f"{depth('account')} AS depth",
        *metric_columns,
    )


def get_top_merchants(approvable: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` merchants by spending per book and currency, breaking ties by ascending merchant key."""
    with_merchant_key = extend(approvable, merchant_key=MERCHANT_KEY).where(
        "merchant_key <> ''"
    )
    group_keys = ["book_id", "currency", "merchant_key"]
    spend = summarize(
        with_merchant_key,
        group_keys,
        spend_cents=sum_cents("amount_cents"),
        receipt_count="count(*)",
        last_purchase="max(receipt_date)",
    )
    ranked = top_per_key(
        spend,
        ["book_id", "currency"],
        ["spend_cents DESC", "merchant_key"],
        top_n,
        "spend_rank",
    )
    return project(
        ranked,
        *group_keys,
        "spend_rank",
        "spend_cents",
        "receipt_count",
        "last_purchase",
    )


def summarize_new_account_requests(
    approvable: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Summarize each proposed new account: its receipt count and how it relates to the book's chart of accounts."""
    requests = summarize(
        approvable.where("account_action = 'create'").withColumnRenamed(
            "categorization_account", "account_name"
        ),
        ["book_id", "account_name"],
        receipt_count="count(*)",
        first_ingested_at="min(ingested_at)",
    )
    chart = project(accounts, "book_id", "active", node="account_name")
    enriched_requests = summarize(
        lookup(
            extend(requests, node=f"explode({lineage('account_name')})"),
            chart,
            ["book_id", "node"],
        ),
        requests.columns,
        reopens="bool_or(node = account_name AND active IS FALSE)",
        nearest_parent="max(node) FILTER (WHERE active AND node <> account_name)",
    )
    normalized_accounts = extend(
        filter_active_accounts(accounts), spelling=lookalike_key("account_name")
    )
    similar_accounts = summarize(
        normalized_accounts, ["book_id", "spelling"], lookalike="min(account_name)"
    )
    return lookup(
        enriched_requests,
        similar_accounts,
        {"book_id": "book_id", "spelling": lookalike_key("account_name")},
    )


def build_account_policy_report(
    approvable: DataFrame, settings: DataFrame, catch_all_account: str
) -> DataFrame:
    """Report each configured book's policy and how often its proposals create an account or use the catch-all."""
    usage = summarize(
        approvable,
        ["book_id"],
        proposal_count="count(*)",
        create_count="count_if(account_action = 'create')",
        catch_all_count=f"count_if(categorization_account = {literal(catch_all_account)})",
    )
    books = (
        settings.select("book_id", "account_policy")
        .join(usage, "book_id", "left")
        .fillna(0)
    )
    return extend(books, catch_all_share="try_divide(catch_all_count, proposal_count)")
