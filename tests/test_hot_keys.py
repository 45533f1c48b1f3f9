"""Data skew tests: query plans distribute hot keys across tasks and still produce correct results."""

import itertools
import random
import re
import statistics
from collections import Counter

import pytest

from tests.support import (
    account_row,
    assert_same_rows,
    create_books,
    index_by_key,
    create_df,
    reply_row,
    settings_row,
    shuffled_columns,
    sql_rows,
)
from tillroll.jobs import find_jobs
from tillroll.jobs.inputs import Inputs
from tillroll.learning.accounts import join_with_charts
from tillroll.operators import recommend
from tillroll.operators.frames import (
    KeySet,
    extend,
    last_per_key,
    lookup,
    project,
    summarize,
    top_per_key,
)
from tillroll.operators.ordered import OrderedGroups, exact_medians
from tillroll.operators.proposals import build_proposals, get_latest_recommendations
from tillroll.operators.readers import prefilter_replies
from tillroll.operators.receipts import RECEIPT_COLUMNS
from tillroll.sources.scratch import materialize


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 'hot', string(id)) AS book_id"
    )


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_build_proposals_uses_skew_joins_for_hot_receipt_and_book(
    spark, lopsided, as_if_large
):
    files_df = project(
        lopsided, receipt_id="book_id", source_path="sha2(string(id), 512)"
    )
    receipts_df = extend(
        files_df, total="11.00", validation_status="'ready_for_review'"
    )
    distinct_receipts_df = project(
        lopsided.where("id = 0 OR book_id <> 'hot'"), "id", receipt_id="book_id"
    )
    assignments_df = project(
        distinct_receipts_df, "receipt_id", book_id="IF(id % 3 = 1, receipt_id, 'hot')"
    )
    books = create_books(
        spark, [settings_row("hot")], [account_row("hot", "Assets:Bank")]
    )
    latest_df = get_latest_recommendations(
        create_df(spark, "recommendation_replies", [reply_row(0, "hot", None, "hot")])
    )

    proposals_df = build_proposals(
        receipts_df, books._replace(assignments=assignments_df), latest_df
    )

    # Assignments are unique per receipt, so the join between replies and assignments has no skew to handle.
    plan = final_plan(proposals_df.select("source_path", "proposal_status"))
    assert re.findall(r"Join\(skew=true\) \[concat\((\w+)#", plan) == [
        "receipt_id",
        "book_id",
    ]


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**7, "BroadcastHashJoin"), (10**5, "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_within_size_limit(lopsided, max_bytes, join):
    keys = KeySet.of(lopsided.select("book_id").distinct(), max_bytes)

    assert join in final_plan(keys.select(lopsided))
    assert "SortMergeJoin" not in final_plan(keys.narrow(lopsided))


def test_prefilter_replies_broadcasts_only_when_selective(lopsided):
    assert "Broadcast" not in final_plan(prefilter_replies(lopsided, lopsided, "id"))
    assert (
        prefilter_replies(lopsided, lopsided.where("id < 55000"), "id").count()
        == 55_000
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(lopsided, as_if_large):
    df = lopsided.selectExpr("*", "sha2(string(id), 512) AS payload")
    joined_df = lookup(
        df, summarize(lopsided, ["book_id"], size="count(*)"), ["book_id"]
    )

    assert "skew=true" in final_plan(
        summarize(joined_df, ["book_id"], last="max(concat(payload, size))")
    )


def test_recommendations_shuffle_line_items_twice(spark, datasets, as_if_large):
    inputs = Inputs(spark, datasets["awkward"])
    receipts_df = materialize(
        inputs.receipts(items=True).select(*RECEIPT_COLUMNS), "receipts"
    )

    recommendations_df = recommend.recommend_accounts(
        receipts_df,
        inputs.books(),
        [recommend.KeywordRecommender(inputs.table("category_keywords"))],
    )

    assert (
        sum("line_items" in columns for columns in shuffled_columns(recommendations_df))
        == 2
    )


def test_proposals_shuffle_line_items_once(spark, datasets, as_if_large):
    proposals_df = Inputs(spark, datasets["awkward"]).proposals(
        items=True, rationale=True
    )

    assert (
        sum("line_items" in columns for columns in shuffled_columns(proposals_df)) == 1
    )


def test_catalog_join_distributes_hot_book_across_tasks(spark, datasets, monkeypatch):
    monkeypatch.setattr(recommend, "CATALOG_ENTRIES_PER_TASK", 20)
    inputs = Inputs(spark, datasets["awkward"])

    recommendations_df = recommend.recommend_accounts(
        inputs.receipts(), inputs.books(), []
    )

    rows = extend(recommendations_df, task="spark_partition_id()").collect()
    rows_per_task = Counter(
        row.task for row in rows if row.book_id == "hot" and row.available_accounts
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_chart_join_distributes_hot_book_across_tasks(spark, lopsided):
    chart_df = spark.range(11).selectExpr(
        "IF(id > 0, 'hot', 'idle') AS book_id", "id AS account"
    )

    pairs_df = extend(
        join_with_charts(lopsided, chart_df, "id", pairs_per_task=3000),
        task="spark_partition_id()",
    )

    partition_sizes = [
        row["count"] for row in pairs_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 75_000


def test_last_and_top_per_key_reduce_rows_before_shuffle(lopsided):
    assert re.search(
        r"Exchange.*partial_max_by",
        final_plan(last_per_key(lopsided, ["book_id"], ["id"])),
        re.DOTALL,
    )
    top_plan = final_plan(top_per_key(lopsided, ["book_id"], ["id"], 5, "rank"))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", top_plan, re.DOTALL)


def test_ordered_groups_split_hot_key_and_preserve_running_aggregates(
    lopsided, many_slices
):
    groups = OrderedGroups.of(lopsided, ["book_id"], ["id"])

    with_counts = groups.with_before("ahead", "sum", "1")
    with_neighbors = with_counts.with_before("previous", "max", "id").with_after(
        "next", "min", "id"
    )

    assert (
        max(row["count"] for row in groups.sliced.groupBy("_slice").count().collect())
        < 15_000
    )
    hot_rows = (
        with_neighbors.rows.where("book_id = 'hot'")
        .sort("id")
        .select("ahead", "previous", "next")
        .collect()
    )
    hot_ids = list(range(0, 60_000, 2))
    assert hot_rows == list(
        zip(itertools.count(), [None, *hot_ids], [*hot_ids[1:], None])
    )
    assert with_neighbors.rows.where(
        "book_id <> 'hot' AND (ahead <> 0 OR coalesce(previous, next) IS NOT NULL)"
    ).isEmpty()


def test_medians_are_exact_across_slices(spark, many_slices):
    rng = random.Random(0)
    groups = {
        str(size): [rng.randrange(-size, size) for _ in range(size)]
        for size in (1, 2, 3, 10, 501, 3000)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "shop STRING, value INT",
    )

    medians = index_by_key(
        exact_medians(df, ["shop"], "value", "median"), "shop", "median"
    )

    assert medians == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "name",
    [
        "account_history",
        "categorize_by_merchant_history",
        "unusual_receipt_totals",
        "receipt_summary",
    ],
)
def test_results_match_sql_with_many_slices_and_auto_broadcast_disabled(
    spark, datasets, many_slices, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "23",
        }
    )

    assert_same_rows(
        find_jobs()[name](spark, datasets["awkward"]),
        sql_rows(datasets["awkward"], name),
    )
