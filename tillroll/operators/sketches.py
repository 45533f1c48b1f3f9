"""Approximate aggregations using mergeable sketches, which tasks build independently regardless of data skew."""

from pyspark.sql import DataFrame

from tillroll.functions.dates import utc_month
from tillroll.functions.sql import literal
from tillroll.functions.text import match_key
from tillroll.operators.books import attach_book
from tillroll.operators.frames import compute_once, extend, project, summarize
from tillroll.operators.receipts import HEADERS, MERCHANT_KEY, SCHEMA_VERSION

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking this many items limits the error of each count to 0.05% of the total item count.
MAX_TRACKED_ITEMS = 6_000
# Frequent-item sketches are pre-aggregated in this many groups, so that no single task merges them all.
MERGE_GROUPS = 64

_DISTINCT_COUNT_COLUMNS = {
    "receipt": "receipt_id",
    "book": "book_id",
    "merchant": "merchant_key",
}


def monthly_reach_sketches(headers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the file count and HyperLogLog sketches of receipts, books and merchants for each UTC month."""
    files = project(
        headers,
        "receipt_id",
        month=utc_month("ingested_at"),
        merchant_key=f"nullif({MERCHANT_KEY}, '')",
    )
    sketch_exprs = {
        f"{name}_sketch": f"hll_sketch_agg({column}, {HLL_LOG_SIZE})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    return summarize(
        attach_book(files, assignments),
        ["month"],
        file_count="count(*)",
        **sketch_exprs,
    )


def estimate_distinct_counts(sketches: DataFrame, period: str) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per ``period``, a SQL expression such as ``year(month)``."""
    estimate_exprs = {
        f"{name}_count": f"hll_sketch_estimate(hll_union_agg({name}_sketch))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return summarize(
        extend(sketches, period=period),
        ["period"],
        file_count="sum(file_count)",
        **estimate_exprs,
    )


def estimate_confidence_quantiles(headers: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the confidence scores per schema version and header field."""
    stack_args = ", ".join(
        f"{literal(header.field)}, {header.confidence}" for header in HEADERS
    )
    scores = project(
        headers,
        f"stack({len(HEADERS)}, {stack_args}) AS (field, score)",
        schema_version=SCHEMA_VERSION,
    )
    quantiles = summarize(
        scores.where("score IS NOT NULL"),
        ["schema_version", "field"],
        score_count="count(*)",
        points=f"percentile_approx(score, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})",
    )
    return extend(quantiles, p05="points[0]", p50="points[1]", p95="points[2]").drop(
        "points"
    )


def find_frequent_items(items: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find the item descriptions whose estimated share of all items is at least ``min_share``, in a single pass."""
    keyed_items = compute_once(items, "item_key", match_key("description")).where(
        "item_key <> ''"
    )
    top_k_by_group = summarize(
        extend(keyed_items, merge_group=f"pmod(hash(item_key), {MERGE_GROUPS})"),
        ["merge_group"],
        items="count(*)",
        leaders=f"approx_top_k(item_key, {int(2 / min_share)}, {max(MAX_TRACKED_ITEMS, int(15 / min_share))})",
    )
    # Each description hashes to exactly one group, and both the group count and the top-k size are bounded.
    combined_top_k = summarize(
        top_k_by_group,
        [],
        item_total="sum(items)",
        leaders="flatten(collect_list(leaders))",
    )
    item_counts = project(
        combined_top_k, "inline(leaders) AS (item_key, estimated_count)", "item_total"
    )
    return item_counts.where(f"estimated_count >= {literal(min_share)} * item_total")


def compute_turnaround_times(
    accepted_files: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return answered and waiting receipt counts and recommendation latency in seconds, by month of first upload."""
    first_uploads = summarize(
        accepted_files, ["receipt_id"], started="min(modified_at)"
    )
    first_replies = summarize(replies, ["receipt_id"], ended="min(replied_at)")
    latencies = project(
        first_uploads.join(first_replies, "receipt_id", "left"),
        start_month=utc_month("started"),
        wait="(unix_micros(ended) - unix_micros(started)) / 1E6",
    )
    monthly_stats = summarize(
        latencies,
        ["start_month"],
        answered_count="count(wait)",
        waiting_count="count_if(wait IS NULL)",
        points=f"percentile_approx(wait, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return extend(
        monthly_stats,
        p50_seconds="points[0]",
        p90_seconds="points[1]",
        p99_seconds="points[2]",
    ).drop("points")
