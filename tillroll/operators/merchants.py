"""Merchant name clustering and account suggestions based on manual categorization history."""

from pyspark.sql import DataFrame

from tillroll.functions.sql import struct
from tillroll.operators.books import HAS_CONTEXT, flag_active_account
from tillroll.operators.frames import extend, lookup, most_common, project, summarize
from tillroll.operators.linkage import connected_components, link_similar_spellings
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.receipts import MERCHANT_KEY
from tillroll.operators.records import get_latest_records
from tillroll.sources.scratch import materialize


def merchant_history(records: DataFrame) -> DataFrame:
    """Return the book, merchant and expense account from each receipt's latest manually entered record."""
    return get_latest_records(records, "book_id", "merchant", "expense_account")


def merchant_history_rules(history: DataFrame, min_records: int = 2) -> DataFrame:
    """Return the most common account and its share for each book and merchant with at least ``min_records`` records."""
    keyed = extend(history, merchant_key=MERCHANT_KEY)
    valid_records = keyed.where(
        "book_id IS NOT NULL AND expense_account IS NOT NULL AND merchant_key <> ''"
    )
    return most_common(
        valid_records, ["book_id", "merchant_key"], "expense_account"
    ).where(f"record_count >= {min_records:d}")


def categorize_by_history(
    context: DataFrame, records: DataFrame, accounts: DataFrame
) -> DataFrame:
    """For each file with a complete context, suggest the active account last chosen for its merchant before ingestion.

    This as-of lookup unions files and records into one timeline per book and merchant instead of joining them. A file
    must not use its own record, so the timeline tracks both the latest record and the latest from a different receipt.
    """
    group_keys = ["book_id", "merchant_key"]
    valid_records = flag_active_account(
        records, accounts, "expense_account", "usable"
    ).where("usable")
    history = project(
        valid_records,
        "book_id",
        merchant_key=MERCHANT_KEY,
        moment="keyed_at",
        record_id="record_id",
        record="struct(keyed_at, record_id, receipt_id, expense_account)",
    ).where("merchant_key <> ''")
    eligible = context.where(HAS_CONTEXT)
    files = project(
        eligible,
        "source_path",
        "receipt_id",
        "book_id",
        merchant_key=MERCHANT_KEY,
        moment="ingested_at",
    )
    events = files.unionByName(history, allowMissingColumns=True)
    receipt_changed = "record.receipt_id IS NOT NULL AND record.receipt_id IS DISTINCT FROM latest.receipt_id"
    # A file has a null record_id, so it sorts before records with the same timestamp and its window excludes them.
    timeline = (
        OrderedGroups.of(events, group_keys, ["moment", "record_id", "source_path"])
        .with_before("latest", "max", "record")
        .with_before("runner_up", "max", f"IF({receipt_changed}, latest, NULL)")
    )
    prior_record = "IF(latest.receipt_id = receipt_id, runner_up, latest)"
    return project(
        timeline.rows.where("record IS NULL"),
        "source_path",
        "receipt_id",
        *group_keys,
        suggested_account=f"{prior_record}.expense_account",
        precedent_id=f"{prior_record}.record_id",
    )


def merchant_name_groups(
    headers: DataFrame, min_length: int = 5, max_edits: int = 1
) -> DataFrame:
    """Cluster merchant names transitively by edit distance and map each to its cluster's most common spelling.

    Names shorter than ``min_length`` are not clustered, since a single edit can produce a different real name.
    """
    counts = summarize(
        project(headers, merchant_key=MERCHANT_KEY),
        ["merchant_key"],
        file_count="count(*)",
    )
    spellings = materialize(counts.where("merchant_key <> ''"), "merchants")
    candidates = spellings.where(f"length(merchant_key) >= {min_length:d}")
    nodes = project(candidates, node="merchant_key", spelling="merchant_key")
    roots = connected_components(link_similar_spellings(nodes, [], max_edits))
    clustered = extend(
        lookup(spellings, roots, {"node": "merchant_key"}),
        root="nvl(root, merchant_key)",
    )
    canonical_key = (
        f"min_by(merchant_key, {struct(rank='-file_count', name='merchant_key')})"
    )
    clusters = summarize(
        clustered, ["root"], canonical_key=canonical_key, group_size="count(*)"
    )
    return lookup(clustered, clusters, ["root"]).drop("root")
