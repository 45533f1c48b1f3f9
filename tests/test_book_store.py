from datetime import UTC, datetime

import pytest

from tests.support import (
    account_row,
    assert_same_rows,
    assignment_row,
    create_books,
    index_by_key,
    create_df,
    collect_rows,
    count_file_scans,
    settings_row,
)
from tillroll.operators.merge import ACCOUNTS, BOOK_TABLES, SETTINGS, upsert
from tillroll.plans.book_store import BookStore
from tillroll.sources.scratch import materialize

SEEDS = (
    [settings_row("home")],
    [account_row("home", "Assets:Bank")] * 2,
    [assignment_row("a")],
)


def test_repeated_bootstrap_writes_only_changed_tables(spark, tmp_path):
    store = BookStore(spark, str(tmp_path), "bootstrap_test")

    store.bootstrap(create_books(spark, SEEDS[0], SEEDS[1]))
    assert spark.table("bootstrap_test.receipt_assignments").isEmpty()
    store.bootstrap(create_books(spark, *SEEDS))
    store.bootstrap(create_books(spark, [settings_row("other")], *SEEDS[1:]))

    assert (tmp_path / "landing").is_dir()
    assert [store.table(table_spec).version() for table_spec in BOOK_TABLES] == [
        2,
        1,
        1,
    ]
    assert [
        spark.table(f"bootstrap_test.{table_spec.name}").count()
        for table_spec in BOOK_TABLES
    ] == [2, 1, 1]


@pytest.mark.parametrize(
    ("assignments", "fault"),
    [
        ([assignment_row("a", None)], "null_book_id"),
        ([assignment_row("a"), assignment_row("a", "b")], "conflicting_rows"),
    ],
)
def test_invalid_seed_leaves_all_tables_unchanged(spark, tmp_path, assignments, fault):
    store = BookStore(spark, str(tmp_path))

    with pytest.raises(ValueError, match=f"receipt_assignments is refused: {fault}"):
        store.bootstrap(create_books(spark, *SEEDS[:2], assignments))

    assert [store.table(table_spec).version() for table_spec in BOOK_TABLES] == [
        0,
        0,
        0,
    ]


def test_upsert_into_empty_table_scans_source_once(spark, tmp_path):
    seed_df = materialize(create_df(spark, SETTINGS.name, SEEDS[0]), "seed")

    merged_df = upsert(
        BookStore(spark, str(tmp_path)).read().settings, seed_df, SETTINGS
    )

    assert count_file_scans("/seed-", merged_df) == 1
    assert_same_rows(merged_df, SEEDS[0])


def test_upsert_defaults_missing_timestamp_to_current_time(spark):
    target_df = create_df(
        spark, SETTINGS.name, [settings_row("home"), settings_row("other")]
    )
    updates_df = create_df(
        spark, SETTINGS.name, [settings_row("home", policy="off")]
    ).drop("updated_at")
    start_time = datetime.now(UTC)

    merged = index_by_key(upsert(target_df, updates_df, SETTINGS), "book_id")

    assert merged["other"] == settings_row("other")
    assert (
        merged["home"]["account_policy"] == "off"
        and merged["home"]["updated_at"] >= start_time
    )


def test_merge_feed_is_idempotent(spark, tmp_path):
    store = BookStore(spark, str(tmp_path))
    original_rows = [
        account_row("home", name, description="old")
        for name in ("Expenses:Food", "expenses:food")
    ]
    inactive_row = account_row("home", "Expenses:Food", active=False)
    null_name_row = account_row("home", None)
    feed_rows = [
        {"change_id": 1} | inactive_row,
        *[{"change_id": 2} | null_name_row] * 2,
    ]

    for _ in range(2):
        store.merge_feed(
            ACCOUNTS,
            create_df(spark, ACCOUNTS.feed, feed_rows),
            create_df(spark, ACCOUNTS.name, original_rows),
        )

        assert_same_rows(store.read().accounts, [inactive_row, original_rows[1]])
        assert index_by_key(store.rejected(ACCOUNTS).read(), "change_id", "reason") == {
            2: "null_account_name"
        }


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    store = BookStore(spark, str(tmp_path))
    store.bootstrap(create_books(spark, SEEDS[0]))
    feed_df = create_df(
        spark, SETTINGS.feed, [{"change_id": 1} | settings_row("home", policy="off")]
    ).repartition(2)

    with pytest.raises(Exception, match="lost home"):
        store.merge_feed(
            SETTINGS, feed_df.where("raise_error(concat('lost ', book_id)) IS NULL")
        )

    assert collect_rows(store.read().settings) == SEEDS[0]
