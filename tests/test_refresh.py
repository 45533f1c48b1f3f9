"""End-to-end refresh tests, from source files to proposals. Merchants and receipts are synthetic."""

import os
from dataclasses import dataclass, replace

import pytest

from tests import brute_force
from tests.support import (
    account_row,
    assert_same_rows,
    assignment_row,
    create_books,
    index_by_key,
    extraction,
    extraction_row,
    file_row,
    create_df,
    parser_row,
    pdf,
    receipt_lines,
    compute_receipt_id,
    recommendation,
    reply_row,
    collect_rows,
    parametrize_jobs,
    count_file_scans,
    settings_row,
    sql_rows,
    write_tables,
)
from tillroll.cli import REPORTS, main
from tillroll.jobs import refresh as jobs
from tillroll.jobs.inputs import Inputs
from tillroll.operators.documents import TextLayerParser
from tillroll.operators.extraction import PatternExtractor
from tillroll.operators.frames import extend
from tillroll.operators.recommend import KeywordRecommender, recommend_accounts
from tillroll.plans.refresh import RefreshConfig, refresh_tables
from tillroll.plans.stages import STAGE_TABLES, StageTables
from tillroll.rules import Rules
from tillroll.sources.landing import LandingFolder

GROCERY_PDF = pdf(receipt_lines())
GROCERY_RECEIPT_ID = compute_receipt_id(GROCERY_PDF)
SOFTWARE_PDF = pdf(
    receipt_lines("Byte Works", ["EDITOR LICENCE  1,190.00"], (1190, 95.2, 1285.2)),
    deflate=True,
)
WRONG_TOTAL_PDF = pdf(receipt_lines("Paper Mill", ["NOTEBOOK  12.00"], (12, 1, 14)))

BOOKS = {
    "book_settings": [settings_row("home"), settings_row("narrow")],
    "book_accounts": [
        account_row(book, name)
        for book in ("home", "narrow")
        for name in ("Assets:Bank", "Expenses:Food")
    ],
    "receipt_assignments": [
        assignment_row(compute_receipt_id(content), book)
        for content, book in [
            (GROCERY_PDF, "home"),
            (SOFTWARE_PDF, "narrow"),
            (WRONG_TOTAL_PDF, "home"),
        ]
    ],
}
KEYWORDS = [
    {"keyword": "rice", "category": "Expenses:Food:Grain"},
    {"keyword": "editor", "category": "Expenses:Software"},
]


@parametrize_jobs("refresh_receipt_tables")
def test_refresh_matches_reference_and_is_idempotent(spark, run):
    columns = list(run.rows[0])
    extractions = brute_force.all_extractions(run.data_dir)
    expected = brute_force.outcomes(
        run.data_dir, columns, extraction_replies=extractions
    )
    assert_same_rows(run.rows, expected)

    counts = [
        row["record_count"]
        for row in collect_rows(jobs.layer_counts(spark, run.data_dir, run.output_dir))
    ]

    assert (
        counts
        == [len(expected)] * 4
        + [sum(row["proposal_status"] is not None for row in expected)] * 2
    )
    tables = StageTables(spark, run.output_dir)
    assert_same_rows(tables.outcomes().select(columns), expected)
    assert [table.version() for table in tables.stored.values()] == [1] * 6
    variant_columns = [
        name
        for stage in STAGE_TABLES
        for name, dtype in tables.read(stage).dtypes
        if dtype == "variant"
    ]
    assert set(variant_columns) == {
        "parsed_document",
        "extracted_receipt",
        "extraction_metadata",
        "account_recommendation",
    }


@parametrize_jobs("propose_from_text_pdfs")
def test_text_pdfs_produce_proposals_without_a_model(run):
    tables = {"extraction_replies": brute_force.text_pdf_extractions(run.data_dir)}
    tables["recommendation_replies"] = [
        reply_row(
            0,
            row["receipt_id"],
            recommendation(row["decision"], account),
            row["book_id"],
        )
        for row in sql_rows(run.data_dir, "recommend_accounts", **tables)
        for account in [row["existing_account"] or row["suggested_new_account"]]
        if row["decision"]
    ]

    assert_same_rows(
        run.rows, brute_force.outcomes(run.data_dir, list(run.rows[0]), **tables)
    )


@dataclass(frozen=True)
class FailingReader:
    """Reader stub that fails its stage at execution time to simulate a cluster outage."""

    name: str = "outage"

    def answer(self, df, pending, *tables):
        return extend(
            df, answer="string(raise_error(concat('outage at ', source_path)))"
        )


def test_refresh_recovers_from_failure_at_any_stage_without_reprocessing_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "old.pdf").write_bytes(SOFTWARE_PDF)
    recommenders = [KeywordRecommender(create_df(spark, "category_keywords", KEYWORDS))]
    books = create_books(spark, *BOOKS.values())
    initial_config = RefreshConfig(
        LandingFolder(str(landing_dir)), books, f"{tmp_path}/store", recommenders
    )
    (before,) = collect_rows(refresh_tables(spark, initial_config).read("proposals"))

    (landing_dir / "new.pdf").write_bytes(GROCERY_PDF)
    os.utime(landing_dir / "new.pdf", (0, 0))
    expanded_accounts_df = create_df(
        spark,
        "book_accounts",
        [*BOOKS["book_accounts"], account_row("narrow", "Expenses:Software")],
    )
    updated_config = replace(
        initial_config,
        books=initial_config.books._replace(accounts=expanded_accounts_df),
        parsers=[TextLayerParser(name="second")],
        extractors=[PatternExtractor(where="true", name="second")],
    )
    for stage in ("parsers", "extractors", "recommenders"):
        with pytest.raises(Exception, match="outage at"):
            refresh_tables(spark, replace(updated_config, **{stage: [FailingReader()]}))
    tables = refresh_tables(spark, updated_config)

    old_id = compute_receipt_id(SOFTWARE_PDF)
    new_id = compute_receipt_id(GROCERY_PDF)
    assert index_by_key(tables.read("files"), "receipt_id", "update_number") == {
        old_id: 1,
        new_id: 2,
    }
    assert index_by_key(tables.read("parsed"), "receipt_id", "origin") == {
        old_id: "text_layer",
        new_id: "second",
    }
    assert index_by_key(tables.read("extracted"), "receipt_id", "extractor") == {
        old_id: "patterns",
        new_id: "second",
    }
    after = index_by_key(tables.read("proposals"), "receipt_id")
    assert (before["account_action"], after[old_id]["account_action"]) == (
        "create",
        "reuse",
    )
    assert (
        before["ingested_at"]
        == after[old_id]["ingested_at"]
        < after[new_id]["ingested_at"]
    )


def last_patched_paths(tables, stage):
    patch_df = tables.spark.read.parquet(tables.stored[stage].current_writes()[-1].path)
    return sorted(row.source_path for row in patch_df.select("source_path").collect())


def assert_matches_full_refresh(tables, config, folder):
    expected = collect_rows(
        refresh_tables(tables.spark, replace(config, folder=folder)).outcomes()
    )
    assert_same_rows(tables.outcomes(), expected, ignoring=["ingested_at"])


def test_incremental_refresh_with_late_replies_and_new_rules_matches_full_refresh(
    spark, tmp_path
):
    files = [
        file_row("a.png"),
        file_row("copy.png"),
        file_row("never.png", b"?"),
        file_row("text.pdf", GROCERY_PDF),
    ]
    data_dir = write_tables(tmp_path, receipt_files=files, **BOOKS)
    image_id = compute_receipt_id(b"x")
    refresh_tables(
        spark, jobs.stored_replies_config(Inputs(spark, data_dir), f"{data_dir}/store")
    )

    write_tables(
        data_dir,
        parser_replies=[parser_row("a.png", ["Inn"])],
        extraction_replies=[
            extraction_row(path, extraction()) for path in ("a.png", "copy.png")
        ],
        recommendation_replies=[
            reply_row(*entry, recommendation())
            for entry in enumerate([image_id, GROCERY_RECEIPT_ID])
        ],
        receipt_assignments=[assignment_row(image_id)],
    )
    config = jobs.stored_replies_config(Inputs(spark, data_dir), f"{data_dir}/store")
    tables = refresh_tables(spark, config)

    ready_statuses = dict.fromkeys(
        ["a.png", "copy.png", "text.pdf"], "ready_for_review"
    )
    assert index_by_key(
        tables.outcomes(), "source_path", "proposal_status"
    ) == ready_statuses | {"never.png": None}
    assert (
        last_patched_paths(tables, "parsed"),
        last_patched_paths(tables, "receipts"),
    ) == (["a.png"], ["a.png", "copy.png"])
    strict_config = replace(config, rules=Rules(strict=True))
    assert_matches_full_refresh(
        refresh_tables(spark, strict_config), strict_config, f"{data_dir}/fresh"
    )
    assert tables.read("proposals").count() == 2


FLAGSHIP_SQL = """
SELECT source_path, receipt.validation_status, account_action, categorization_account, proposal_balanced
FROM demo.gold_receipts AS receipt
LEFT JOIN demo.silver_account_recommendations USING (source_path)
LEFT JOIN demo.gold_transaction_proposals USING (source_path)
ORDER BY source_path
"""


def test_book_change_rebuilds_only_affected_files_and_updates_published_tables(
    spark, tmp_path
):
    files = [
        file_row(f"{i}.pdf", content)
        for i, content in enumerate([GROCERY_PDF, SOFTWARE_PDF, WRONG_TOTAL_PDF])
    ]
    invalid_files = [file_row("a.txt"), file_row("b.txt", b""), file_row("c.png", b"")]
    data_dir = write_tables(
        tmp_path,
        receipt_files=files + invalid_files,
        category_keywords=KEYWORDS,
        **BOOKS,
    )

    def refresh():
        return refresh_tables(
            spark,
            replace(
                jobs.model_free_config(Inputs(spark, data_dir), data_dir),
                namespace="demo",
            ),
        )

    refresh()
    before = spark.sql(FLAGSHIP_SQL).collect()
    write_tables(data_dir, book_accounts=[account_row("narrow", "Expenses:Software")])
    tables = refresh()

    assert before == [
        ("0.pdf", "ready_for_review", "reuse", "Expenses:Food", True),
        ("1.pdf", "ready_for_review", "create", "Expenses:Software", True),
        ("2.pdf", "arithmetic_mismatch", None, None, None),
    ]
    assert [row.account_action for row in spark.sql(FLAGSHIP_SQL).collect()] == [
        "reuse",
        "reuse",
        None,
    ]
    assert [table.version() for table in tables.stored.values()] == [1, 1, 1, 1, 2, 2]
    assert (
        last_patched_paths(tables, "recommendations")
        == last_patched_paths(tables, "proposals")
        == ["1.pdf"]
    )
    assert sorted(tables.rule_report().collect()) == [
        (1, "non_empty_file", 4, 2, 2, 3, 2),
        (1, "supported_receipt_type", 4, 2, 1, 3, 2),
        (2, "non_empty_file", 0, 0, 0, 0, 0),
        (2, "supported_receipt_type", 0, 0, 0, 0, 0),
    ]
    assert index_by_key(
        tables.intake.quarantine.read(), "file_path", "content"
    ) == index_by_key(invalid_files, "file_path", "content")


def test_large_chart_of_accounts_is_stored_once_and_returned_with_every_recommendation(
    spark, tmp_path
):
    files = [file_row(f"{i}.pdf", GROCERY_PDF) for i in range(200)]
    files += [
        file_row("other.pdf", SOFTWARE_PDF),
        file_row("unassigned.pdf", pdf(receipt_lines("Lost Shop"))),
    ]
    chart_of_accounts = [
        account_row("home", f"Expenses:{compute_receipt_id(b'%d' % i)}")
        for i in range(1500)
    ]
    data_dir = write_tables(
        tmp_path, receipt_files=files, category_keywords=KEYWORDS, **BOOKS
    )
    for accounts in (chart_of_accounts, [account_row("home", "Expenses:Food:Grain")]):
        write_tables(data_dir, book_accounts=accounts)
        config = replace(
            jobs.model_free_config(Inputs(spark, data_dir), f"{data_dir}/store"),
            namespace="long_chart",
        )
        tables = refresh_tables(spark, config)

    stored_table = tables.stored["recommendations"]
    published_df = spark.table("long_chart.silver_account_recommendations")
    assert stored_table.storage.size_in_bytes(stored_table.path) < 4 * 1024**2
    select_exprs = (
        "source_path",
        "md5(to_json(available_accounts)) AS catalog",
        "md5(recommendation_context) AS text",
    )
    expected = collect_rows(
        recommend_accounts(
            tables.read("receipts"), config.books, config.recommenders
        ).selectExpr(*select_exprs)
    )
    for df in (tables.read("recommendations"), published_df):
        assert_same_rows(df.selectExpr(*select_exprs), expected)
        assert not any(
            "/endings/" in path
            for path in df.select("source_path", "recommender").inputFiles()
        )


def test_changed_proposals_are_rebuilt_without_materializing_their_input(
    spark, tmp_path, written
):
    data_dir = write_tables(
        tmp_path,
        receipt_files=[file_row("a.pdf", SOFTWARE_PDF)],
        category_keywords=KEYWORDS,
        **BOOKS,
    )
    refresh_tables(spark, jobs.model_free_config(Inputs(spark, data_dir), data_dir))
    write_tables(data_dir, book_accounts=[account_row("narrow", "Expenses:Software")])
    written.clear()

    tables = refresh_tables(
        spark, jobs.model_free_config(Inputs(spark, data_dir), data_dir)
    )

    # Line items are written once as recommender input and once in the proposals table.
    assert [
        "proposal_status" in df.columns for df in written if "line_items" in df.columns
    ] == [False, True]
    assert tables.read("proposals").first().account_action == "reuse"


def test_new_files_are_validated_without_scanning_older_extractions(
    spark, tmp_path, written
):
    data_dir = write_tables(tmp_path, receipt_files=[file_row("old.pdf", GROCERY_PDF)])
    config = jobs.model_free_config(Inputs(spark, data_dir), data_dir)
    refresh_tables(spark, config, "receipts")
    write_tables(data_dir, receipt_files=[file_row("new.pdf", WRONG_TOTAL_PDF)])

    tables = refresh_tables(spark, config, "receipts")

    assert count_file_scans(STAGE_TABLES["extracted"], written[-1]) == 1
    statuses = index_by_key(tables.read("receipts"), "source_path", "validation_status")
    assert statuses == {"old.pdf": "ready_for_review", "new.pdf": "arithmetic_mismatch"}


def test_reply_lookup_scans_old_and_new_files_once_each(spark, tmp_path, written):
    data_dir = write_tables(
        tmp_path, receipt_files=[file_row("late.png"), file_row("blank.png")]
    )
    refresh_tables(spark, jobs.stored_replies_config(Inputs(spark, data_dir), data_dir))
    replies = [parser_row(path, ["Inn"]) for path in ("late.png", "new.png", None)]
    replies.append(parser_row("blank.png", []) | {"parsed_document": None})
    write_tables(data_dir, receipt_files=[file_row("new.png")], parser_replies=replies)
    written.clear()

    tables = refresh_tables(
        spark, jobs.stored_replies_config(Inputs(spark, data_dir), data_dir), "parsed"
    )

    (patch_df,) = (df for df in written if "parsed_document" in df.columns)
    assert count_file_scans(STAGE_TABLES["files"], patch_df) == 2
    assert last_patched_paths(tables, "parsed") == ["late.png", "new.png"]
    origins = index_by_key(tables.read("parsed"), "source_path", "origin")
    assert origins == {"late.png": "reply", "new.png": "reply", "blank.png": "none"}


def test_stored_recommendations_reuse_book_ids_from_pending_files(
    spark, tmp_path, written
):
    unassigned_pdf = pdf(receipt_lines("Lost Shop"))
    reply = reply_row(1, GROCERY_RECEIPT_ID, recommendation())
    contents = {
        "a.pdf": GROCERY_PDF,
        "copy.pdf": GROCERY_PDF,
        "blank.pdf": SOFTWARE_PDF,
        "unassigned.pdf": unassigned_pdf,
    }
    replies = [
        reply,
        reply,
        reply_row(2, compute_receipt_id(SOFTWARE_PDF), None, "narrow"),
    ]
    replies.append(
        reply_row(3, compute_receipt_id(unassigned_pdf), recommendation(), None)
    )
    data_dir = write_tables(tmp_path, recommendation_replies=replies, **BOOKS)
    config = jobs.stored_replies_config(Inputs(spark, data_dir), data_dir)
    refresh_tables(spark, config, "recommendations")
    write_tables(data_dir, receipt_files=[file_row(*file) for file in contents.items()])
    written.clear()

    tables = refresh_tables(spark, config, "recommendations")

    assert count_file_scans("receipt_assignments", *written) == 1
    assert count_file_scans(STAGE_TABLES["receipts"], written[-1]) == 1
    recommendations_df = tables.read("recommendations").select(
        "source_path", "book_id", "recommender", "context_error"
    )
    assert sorted(recommendations_df.collect()) == [
        ("a.pdf", "home", "reply", None),
        ("blank.pdf", "narrow", None, None),
        ("copy.pdf", "home", "reply", None),
        ("unassigned.pdf", None, None, "missing_receipt_assignment"),
    ]


def test_cli_processes_receipts_end_to_end(spark, tmp_path, capsys, configure):
    configure({"spark.sql.session.timeZone": "UTC"})
    data_dir = write_tables(tmp_path / "data", **BOOKS, category_keywords=KEYWORDS)
    store_dir = tmp_path / "store"
    main(["bootstrap", "--data", data_dir, "--store", str(store_dir)])
    uploads = {
        "1.pdf": GROCERY_PDF,
        "2 %.PDF": SOFTWARE_PDF,
        "3.pdf": WRONG_TOTAL_PDF,
        "4.png": b"?",
        "5.txt": b"?",
    }
    for name, content in uploads.items():
        (store_dir / "landing" / name).write_bytes(content)

    main(
        [
            "refresh",
            "--store",
            str(store_dir),
            "--keywords",
            f"{data_dir}/category_keywords.parquet",
            "--fail-on-empty",
        ]
    )
    main(
        [
            "report",
            "summary",
            "--store",
            str(store_dir),
            "--save",
            f"{tmp_path}/summary",
        ]
    )

    summary_df = spark.read.parquet(f"{tmp_path}/summary").orderBy("source_file")
    columns = (
        "source_file",
        "validation_status",
        "account_action",
        "categorization_account",
        "proposal_status",
    )
    assert [tuple(row) for row in summary_df.select(*columns).collect()] == [
        ("1.pdf", "ready_for_review", "reuse", "Expenses:Food", "ready_for_review"),
        (
            "2 %.PDF",
            "ready_for_review",
            "create",
            "Expenses:Software",
            "ready_for_review",
        ),
        ("3.pdf", "arithmetic_mismatch", None, None, None),
        ("4.png", "extraction_error", None, None, None),
    ]
    assert "|Gold: transaction proposals    |2" in capsys.readouterr().out
    tables = StageTables(spark, str(store_dir))
    assert [len(report(tables).collect()) for report in REPORTS.values()] == [
        len(STAGE_TABLES),
        4,
        4,
        4,
        2,
        4,
        2,
    ]
