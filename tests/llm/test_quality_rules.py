"""Tests for rule-based quality filtering. The low-quality texts are synthetic."""

import random

from tests.llm.support import (
    documents,
    labels,
    edge_case_documents,
    edge_case_rows,
    physical_plan,
    random_words,
    read_column,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, index_by_key, collect_rows
from tillroll.llm import jobs
from tillroll.llm.quality_rules import (
    Condition,
    apply_rules,
    learn_rules,
    text_statistics,
)
from tillroll.llm.statements import TEXT_STATISTICS_SQL


def test_statistics_match_hand_computed_values(spark):
    (row,) = collect_rows(
        text_statistics(documents(spark, ["a b c #é\n \na b c #é\n \n<🙂>\ta b"]))
    )

    counts = [
        row[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    assert counts == [11, 15, 4, 1, 8]


def test_statistics_match_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é\xa0   \n\n\r\x0b", k=rng.randrange(400)))
        for _ in range(200)
    ]
    boundary_texts = [
        " ".join(map(str, [*range(size), *range(n_repeated)]))
        for size, n_repeated in [(49, 0), (50, 0), (45, 15)]
    ]
    data_dir = write_corpus(tmp_path, documents=edge_case_rows(texts + boundary_texts))

    rows = collect_rows(jobs.quality_rule_results(spark, data_dir))

    assert_same_rows(
        rows, run_sql(data_dir, TEXT_STATISTICS_SQL), ignoring=["kept", "failed_rule"]
    )
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_job_matches_sql_and_keeps_high_quality_documents(spark, sample_dir):
    quality = read_column(sample_dir, "labels", "quality")
    rows = collect_rows(jobs.quality_rule_results(spark, sample_dir))

    assert_same_rows(
        rows, run_sql(sample_dir, TEXT_STATISTICS_SQL), ignoring=["kept", "failed_rule"]
    )
    labeled_rows = [row for row in rows if row["doc_id"] in quality]
    assert all(
        row["kept"] == (quality[row["doc_id"]] and not row["base_failed"])
        for row in labeled_rows
    )


def test_learns_conjunction_and_second_rule_despite_label_noise(spark):
    rng, texts, true_labels = random.Random(0), [], []
    for _ in range(900):
        is_upper = rng.random() < 0.5
        is_short = rng.random() < 0.5
        is_spam = rng.random() < 0.1
        text = (" # " if is_spam else " ").join(
            random_words(
                rng, rng.randint(60, 80) if is_short else rng.randint(200, 240)
            )
        )
        texts.append(text.upper() if is_upper else text)
        true_labels.append(not (is_spam or is_upper and is_short))
    noisy_labels = [int(label ^ (rng.random() < 0.02)) for label in true_labels[:600]]
    stats_df = text_statistics(documents(spark, texts))

    rules = learn_rules(stats_df, labels(spark, noisy_labels))

    predictions = index_by_key(apply_rules(stats_df, rules), "doc_id", "kept")
    assert 2 <= len(rules) <= 4 and len(rules[0]) >= 2
    assert (
        sum(predictions[doc_id] != true_labels[doc_id] for doc_id in range(600, 900))
        <= 6
    )


def test_reports_first_matching_rule_without_shuffle_or_python_udf(spark):
    rules = [
        (Condition("word_count", ">=", 10_000),),
        (Condition("word_count", ">=", 1000),),
    ]

    result_df = apply_rules(text_statistics(edge_case_documents(spark)), rules)

    failed_rules = {
        row.n_words: row.failed_rule for row in result_df.collect() if row.failed_rule
    }
    assert failed_rules == {3000: "word_count >= 1000", 40_000: "word_count >= 10000"}
    assert not any(
        operator in physical_plan(result_df) for operator in ("Exchange", "Python")
    )
