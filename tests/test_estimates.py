"""Check that approximate aggregates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.support import (
    index_by_key,
    read_table,
    compute_receipt_id,
    parametrize_jobs,
    sql_rows,
)
from tillroll.operators import sketches
from tillroll.operators.receipts import HEADERS
from tillroll.sources.stored import StoredTable

DATASETS = ("large", "awkward")


def assert_quantile(estimate, values, quantile, relative_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - relative_error) * len(values) - 1
    )


@parametrize_jobs("approx_monthly_reach", on=DATASETS)
def test_monthly_quarterly_and_overall_distinct_counts_within_tolerance(spark, run):
    book_by_receipt = index_by_key(
        read_table(run.data_dir, "receipt_assignments"), "receipt_id", "book_id"
    )
    files_by_period = defaultdict(list)
    for row in sql_rows(run.data_dir, "typed_headers"):
        for period in (
            f"{row['ingested_at']:%Y-%m}",
            f"Q{(row['ingested_at'].month + 2) // 3}",
            "all",
        ):
            files_by_period[period].append(
                (
                    row["receipt_id"],
                    book_by_receipt.get(row["receipt_id"]),
                    row["merchant_key"],
                )
            )

    estimates = index_by_key(run.rows, "period")
    sketches_df = StoredTable(spark, f"{run.output_dir}/monthly_reach_sketches").read()
    estimates |= index_by_key(
        sketches.estimate_distinct_counts(sketches_df, "concat('Q', quarter(month))"),
        "period",
    )

    assert estimates.keys() == files_by_period.keys()
    for period, files in files_by_period.items():
        assert estimates[period]["file_count"] == len(files)
        for column, values in zip(
            ("receipt_count", "book_count", "merchant_count"), zip(*files)
        ):
            assert estimates[period][column] == pytest.approx(
                len(set(filter(None, values))), rel=0.05, abs=2
            )


@parametrize_jobs("approx_confidence_quantiles", on=DATASETS)
def test_confidence_quantiles(run):
    scores = defaultdict(list)
    for row in sql_rows(run.data_dir, "normalize_receipt_headers"):
        for header in HEADERS:
            if row[header.confidence] is not None:
                scores[
                    row["extraction_schema_version"] or "unknown", header.field
                ].append(row[header.confidence])

    estimates = {(row["schema_version"], row["field"]): row for row in run.rows}

    assert estimates.keys() == scores.keys()
    for key, row in estimates.items():
        assert row["score_count"] == len(scores[key])
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_quantile(row[column], scores[key], quantile, 0.01)


def assert_frequent_items(result, exact_counts):
    total = exact_counts.total()
    estimates = index_by_key(result, "item_key")
    assert {
        key for key, count in exact_counts.items() if count >= 0.003 * total
    } <= estimates.keys()
    for key, row in estimates.items():
        assert exact_counts[key] >= 0.002 * total and row["item_total"] == total
        assert row["estimated_count"] == pytest.approx(
            exact_counts[key], abs=0.001 * total
        )


@parametrize_jobs("approx_frequent_items", on=DATASETS)
def test_frequent_items(run):
    items = sql_rows(run.data_dir, "normalize_line_items")
    exact_counts = Counter(brute_force.match_key(row["description"]) for row in items)
    del exact_counts[""]

    assert_frequent_items(run.rows, exact_counts)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_item_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 220 = 1 THEN 'in' WHEN id % 340 = 2 THEN 'out' END"
    items_df = spark.range(1_500_000).selectExpr(
        f"nvl({frequent_item_expr}, string(id)) AS description"
    )

    assert_frequent_items(
        sketches.find_frequent_items(items_df),
        Counter(items_df.toArrow()["description"].to_pylist()),
    )


@parametrize_jobs("approx_turnaround_times", on=DATASETS)
def test_turnaround_times(run):
    upload_times = defaultdict(list)
    reply_times = defaultdict(list)
    for row in brute_force.accepted_files(run.data_dir):
        upload_times[compute_receipt_id(row["content"])].append(row["modified_at"])
    for row in read_table(run.data_dir, "recommendation_replies"):
        reply_times[row["receipt_id"]].append(row["replied_at"])
    latencies_by_month = defaultdict(list)
    for receipt_id, timestamps in upload_times.items():
        latency = (
            (min(reply_times[receipt_id]) - min(timestamps)).total_seconds()
            if reply_times[receipt_id]
            else None
        )
        latencies_by_month[min(timestamps).date().replace(day=1)].append(latency)

    estimates = index_by_key(run.rows, "start_month")

    assert estimates.keys() == latencies_by_month.keys()
    for month, row in estimates.items():
        latencies = [
            latency for latency in latencies_by_month[month] if latency is not None
        ]
        assert (row["answered_count"], row["waiting_count"]) == (
            len(latencies),
            latencies_by_month[month].count(None),
        )
        for column, quantile in {
            "p50_seconds": 0.5,
            "p90_seconds": 0.9,
            "p99_seconds": 0.99,
        }.items():
            assert_quantile(row[column], latencies, quantile, 0.005)
