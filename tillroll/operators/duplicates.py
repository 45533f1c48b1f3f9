"""Detect duplicates that would be booked twice: identical files, and different files for the same purchase."""

from pyspark.sql import DataFrame

from tillroll.operators.books import attach_book
from tillroll.operators.frames import extend, lookup, project, summarize
from tillroll.operators.ingest import filter_accepted_files
from tillroll.operators.linkage import connected_components, link_similar_spellings
from tillroll.operators.receipts import (
    MERCHANT_KEY,
    deduplicate_receipts,
    filter_valid_receipts,
)
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.scratch import materialize


def find_duplicate_uploads(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize each set of identical files: the copy to keep, the redundant bytes and the number of books."""
    upload_stats = summarize(
        filter_accepted_files(files, rules),
        ["receipt_id"],
        file_count="count(*)",
        kept_path="min(file_path)",
        spare_bytes="sum(size_bytes) - min_by(size_bytes, file_path)",
        book_count="count(DISTINCT upload_book)",
        first_modified_at="min(modified_at)",
        last_modified_at="max(modified_at)",
    )
    return upload_stats.where("file_count > 1")


def duplicate_purchase_groups(
    receipts: DataFrame, assignments: DataFrame, max_days: int = 1, max_edits: int = 2
) -> DataFrame:
    """Group valid receipts transitively linked by the same book and amount, a close date and a similar merchant.

    Exact matches on all of these are collapsed into one purchase first, so any number of them is a single graph node.
    """
    amount_keys = ["book_id", "currency", "total"]
    purchase_keys = [*amount_keys, "day", "spelling"]
    match_fields = project(
        filter_valid_receipts(receipts),
        "receipt_id",
        "source_path",
        "currency",
        "total",
        day="unix_date(receipt_date)",
        spelling=MERCHANT_KEY,
    )
    assigned = attach_book(deduplicate_receipts(match_fields), assignments).where(
        "book_id IS NOT NULL"
    )
    members = materialize(project(assigned, "receipt_id", *purchase_keys), "purchases")
    purchases = summarize(
        members, purchase_keys, node="min(receipt_id)", receipts="count(*)"
    )

    repeated_amounts = summarize(purchases, amount_keys, rivals="count(*)").where(
        "rivals > 1"
    )
    candidates = lookup(purchases, repeated_amounts, amount_keys, "left_semi")
    # Two dates are within max_days if and only if some window of max_days + 1 days contains both.
    date_windows = extend(
        candidates, span=f"explode(sequence(day, day + {max_days:d}))"
    )
    components = connected_components(
        link_similar_spellings(date_windows, [*amount_keys, "span"], max_edits)
    )

    grouped = extend(
        purchases.join(components, "node", "left"), group_id="nvl(root, node)"
    )
    group_sizes = summarize(grouped, ["group_id"], group_size="sum(receipts)").where(
        "group_size > 1"
    )
    groups = project(
        lookup(grouped, group_sizes, ["group_id"], "inner"),
        *purchase_keys,
        "group_id",
        "group_size",
    )
    return project(
        lookup(members, groups, purchase_keys, "inner"),
        "receipt_id",
        "book_id",
        "group_id",
        "group_size",
    )
