"""Property-based tests comparing scalar expressions with pure Python reference implementations."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import index_by_key
from tillroll.functions import accounts, text
from tillroll.functions.replies import score_bucket
from tillroll.functions.sql import literal
from tillroll.operators.frames import extend

batch_test_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def text_batches(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=8).map("".join),
        min_size=40,
        max_size=60,
        unique=True,
    )


def evaluate(spark, values, **expressions):
    return index_by_key(
        extend(
            spark.createDataFrame([(value,) for value in values], ["value"]),
            **expressions
        ),
        "value",
    )


@batch_test_settings
@given(values=text_batches(*"aÉΣß店🙂7' \t\n\x1c\x85 \u200b\u3000"))
def test_text_normalization_and_tokenization_follow_unicode_rules(spark, values):
    results = evaluate(
        spark,
        values,
        stripped=text.strip("value", text.WHITE_SPACE + text.SEPARATOR_CONTROLS),
        key=text.match_key("value"),
        blank=text.is_blank("value"),
        words=text.words("value"),
    )

    for value, result in results.items():
        assert result["stripped"] == value.strip()
        assert result["key"] == brute_force.match_key(value) and result["blank"] == (
            result["key"] == ""
        )
        assert sorted(result["words"]) == sorted(brute_force.words(value))


@batch_test_settings
@given(values=text_batches("Expenses:", "Expenses", "expenses", ":", "Food", " ", "\n"))
def test_validates_and_splits_colon_delimited_account_names(spark, values):
    results = evaluate(
        spark,
        values,
        sound=accounts.is_well_formed_expense("value", "Expenses"),
        lineage=accounts.lineage("value"),
    )

    for name, result in results.items():
        segments = name.split(":")
        assert result["sound"] == bool(regex.fullmatch("Expenses(?::[^:]+)+", name))
        assert result["lineage"] == [
            ":".join(segments[: depth + 1]) for depth in range(len(segments))
        ]


@batch_test_settings
@given(
    values=text_batches(
        "'", '"', "\\", "%", "_", "u0041", "${", "env:PATH}", "--", "\n", "🙂"
    )
)
def test_sql_literal_round_trips_arbitrary_text(spark, values):
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_score_bucket_matches_highest_threshold_met(spark):
    scores = [
        bucket / 100 + offset
        for bucket in range(101)
        for offset in (-1e-12, 0.0, 0.005)
    ] + [-3.0, 7.0]

    results = evaluate(spark, scores, step=score_bucket("value", 100))

    for score, result in results.items():
        assert result["step"] == max(
            (bucket for bucket in range(101) if score >= bucket / 100), default=0
        )
