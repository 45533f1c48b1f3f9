"""Test model accuracy on holdout data after the training cutoff, reproducibility and persistence."""

import itertools
import json
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel

from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_df,
    parser_row,
    receipt_lines,
    read_table,
    collect_rows,
    parametrize_jobs,
    sql_rows,
    write_tables,
)
from tillroll.jobs import learning as jobs
from tillroll.jobs.inputs import Inputs
from tillroll.jobs.proposals import recommend_accounts
from tillroll.learning import accounts, line_roles, misreads
from tillroll.learning.saving import load_model
from tillroll.operators.recommend import KeywordRecommender
from tillroll.sources.stored import StoredTable


def expense_charts(data_dir):
    charts = defaultdict(set)
    for row in read_table(data_dir, "book_accounts"):
        if row["active"] and row["account_name"].startswith("Expenses:"):
            charts[row["book_id"]].add(row["account_name"])
    return charts


def records_since_cutoff(data_dir):
    return [
        row
        for row in read_table(data_dir, "receipt_records")
        if row["keyed_at"] >= jobs.DEFAULT_CUTOFF
    ]


@parametrize_jobs("learn_expense_accounts", on=["large"])
def test_account_model_meets_accuracy_threshold(run):
    predictions = index_by_key(run.rows, "record_id", "predicted_account")
    charts = expense_charts(run.data_dir)

    eval_rows = [
        row
        for row in records_since_cutoff(run.data_dir)
        if row["expense_account"] in charts[row["book_id"]]
    ]

    assert (
        mean(
            predictions[row["record_id"]] == row["expense_account"] for row in eval_rows
        )
        >= 0.8
    )


@parametrize_jobs("learn_expense_accounts")
def test_predicts_accounts_from_book_chart_without_label_leakage(spark, run, tmp_path):
    predictions = index_by_key(run.rows, "record_id")
    charts = expense_charts(run.data_dir)

    assert predictions.keys() == {
        row["record_id"] for row in records_since_cutoff(run.data_dir)
    }
    for row in predictions.values():
        if chart := charts[row["book_id"]]:
            assert row["predicted_account"] in chart and 0 < row["confidence"] <= 1
        else:
            assert row["predicted_account"] is None and row["confidence"] is None

    relabelled = [
        (
            row | {"expense_account": "Expenses:Sundries"}
            if row["record_id"] in predictions
            else row
        )
        for row in reversed(read_table(run.data_dir, "receipt_records"))
    ]
    relabelled_dir = write_tables(
        tmp_path,
        receipt_records=relabelled,
        book_accounts=read_table(run.data_dir, "book_accounts"),
    )
    jobs.learn_expense_accounts(spark, relabelled_dir, relabelled_dir)
    model = accounts.AccountModel.load(spark, f"{relabelled_dir}/account_model")
    holdout_df = create_df(
        spark, "receipt_records", records_since_cutoff(relabelled_dir)
    )
    assert_same_rows(
        accounts.predict(
            model, holdout_df, Inputs(spark, relabelled_dir).table("book_accounts")
        ),
        run.rows,
    )


@parametrize_jobs("learn_line_roles", on=["large"])
def test_line_role_model_meets_recall_threshold_and_predicts_after_reload(spark, run):
    for role in line_roles.ROLES:
        assert (
            mean(
                row["predicted_role"] == role
                for row in run.rows
                if row["label"] == role
            )
            >= 0.95
        )
    model = load_model(spark, NaiveBayesModel, f"{run.output_dir}/line_role_model")
    document_df = create_df(
        spark,
        "parser_replies",
        [parser_row("a", receipt_lines(items=["TOTAL CARE KIT 10.00"]))],
    )
    roles = index_by_key(
        line_roles.predict(model, line_roles.document_lines(document_df)),
        "element_number",
        "predicted_role",
    )
    expected = {
        1: "merchant",
        4: "item",
        6: "subtotal",
        7: "tax",
        8: "total",
        9: "payment_method",
    }
    assert expected.items() <= roles.items()


@parametrize_jobs("learn_line_roles", on=["large"])
def test_labels_every_holdout_line_with_first_citing_field(run):
    statuses = index_by_key(
        sql_rows(run.data_dir, "validate_receipts"), "source_path", "validation_status"
    )
    replies = index_by_key(
        read_table(run.data_dir, "extraction_replies"),
        "source_path",
        "extracted_receipt",
    )
    expected = []
    for row in read_table(run.data_dir, "parser_replies"):
        path = row["source_path"]
        if (
            statuses.get(path) != "ready_for_review"
            or row["ingested_at"] < jobs.DEFAULT_CUTOFF
        ):
            continue
        response = json.loads(replies[path])["response"]
        headers = (
            "merchant",
            "transaction_date",
            "subtotal",
            "tax",
            "total",
            "payment_method",
        )
        fields = [(name, response[name]) for name in headers]
        fields += [
            ("item", (item or {}).get("description") or {})
            for item in response["line_items"]
        ]
        for line_number, line in enumerate(
            brute_force.json_object(row["parsed_document"], {}).get("elements") or [], 1
        ):
            citing_roles = (
                role
                for role, field in fields
                if line["id"] in (field.get("citation_ids") or [])
            )
            expected.append(
                {
                    "source_path": path,
                    "element_number": line_number,
                    "label": next(citing_roles, "other"),
                }
            )

    assert_same_rows(run.rows, expected, ignoring=["predicted_role"])


@parametrize_jobs("learn_misread_risk", on=["large"])
def test_scores_every_holdout_receipt_with_reconciled_totals(run):
    statuses = index_by_key(
        sql_rows(run.data_dir, "validate_receipts"), "source_path", "validation_status"
    )

    assert index_by_key(run.rows, "source_path", "receipt_id") == {
        row["source_path"]: row["receipt_id"]
        for row in read_table(run.data_dir, "extraction_replies")
        if statuses[row["source_path"]] in ("ready_for_review", "low_confidence")
        if row["ingested_at"] >= jobs.DEFAULT_CUTOFF
    }


@parametrize_jobs("learn_misread_risk", on=["large"])
def test_misread_model_meets_auc_threshold_and_is_calibrated(spark, run):
    risks = index_by_key(run.rows, "source_path")

    labels = defaultdict(lambda: None)
    for row in sql_rows(run.data_dir, "header_comparisons"):
        labels[row["source_path"]] = labels[row["source_path"]] or not row["correct"]
    assert all(
        row["misread"] == labels[path] and 0 <= row["risk"] <= 1
        for path, row in risks.items()
    )
    pos_scores, neg_scores = (
        [row["risk"] for row in risks.values() if row["misread"] is label]
        for label in (True, False)
    )
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores)
        >= 0.7
    )
    assert mean(pos_scores + neg_scores) == pytest.approx(
        len(pos_scores) / len(pos_scores + neg_scores), abs=0.05
    )

    model = load_model(
        spark, LogisticRegressionModel, f"{run.output_dir}/misread_model"
    )
    predictions_df = misreads.predict(
        model, misreads.plausible_receipts(Inputs(spark, run.data_dir).receipts())
    )
    recomputed_risks = index_by_key(
        predictions_df.select("source_path", "risk"), "source_path", "risk"
    )
    assert all(recomputed_risks[path] == row["risk"] for path, row in risks.items())


@parametrize_jobs("group_uncategorized_receipts", on=["large"])
def test_clusters_contain_similar_purchases(run):
    clusters = index_by_key(run.rows, "source_path", "group_id")

    statuses = index_by_key(
        sql_rows(run.data_dir, "build_ledger_proposals"),
        "source_path",
        "proposal_status",
    )
    assert clusters.keys() == {
        path
        for path, status in statuses.items()
        if status == "needs_manual_categorization"
    }
    assert (
        set(clusters.values()) <= set(range(20))
        and max(Counter(clusters.values()).values()) <= len(clusters) / 2
    )
    words = defaultdict(set)
    for row in sql_rows(run.data_dir, "validate_receipts") + sql_rows(
        run.data_dir, "normalize_line_items"
    ):
        words[row["source_path"]] |= brute_force.words(
            row.get("merchant"), row.get("description")
        )
    pairs = [
        (
            len(words[left] & words[right]) / (len(words[left] | words[right]) or 1),
            clusters[left] == clusters[right],
        )
        for left, right in itertools.combinations(clusters, 2)
    ]
    assert all(same_cluster for similarity, same_cluster in pairs if similarity == 1)
    intra_cluster_similarity = mean(
        similarity for similarity, same_cluster in pairs if same_cluster
    )
    assert intra_cluster_similarity >= 2 * mean(similarity for similarity, _ in pairs)


@parametrize_jobs(
    "learn_line_roles",
    "learn_misread_risk",
    "group_uncategorized_receipts",
    on=["awkward"],
)
def test_edge_case_results_are_independent_of_partitioning(spark, run, configure):
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )

    assert run.rows
    assert_same_rows(getattr(jobs, run.job)(spark, run.data_dir), run.rows)


@parametrize_jobs("derive_category_keywords", on=["realistic"])
def test_keyword_recommender_works_with_derived_keywords(spark, run):
    keywords_df = StoredTable(spark, f"{run.output_dir}/category_keywords").read()

    recommendations_df = recommend_accounts(
        spark, run.data_dir, recommenders=[KeywordRecommender(keywords_df)]
    )

    assert keywords_df.columns == ["keyword", "category"]
    assert (
        Counter(
            row["decision"] for row in collect_rows(recommendations_df)
        ).most_common(1)[0][0]
        == "existing_account"
    )
