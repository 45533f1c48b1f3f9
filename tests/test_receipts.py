"""Tests for type casting and validation of extractions. Replies are synthetic, and many are deliberately malformed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    index_by_key,
    extraction,
    extraction_row,
    create_df,
    item,
    collect_rows,
    scored,
)
from tillroll import Rules
from tillroll.operators.receipts import RECEIPT_COLUMNS, validate_receipts


def validate(spark, replies, rules=Rules()):
    rows = [extraction_row(str(index), reply) for index, reply in enumerate(replies)]
    validated_df = validate_receipts(
        create_df(spark, "extraction_replies", rows), rules
    ).select(*RECEIPT_COLUMNS)
    results = index_by_key(validated_df, "source_path")
    return [results[row["source_path"]] for row in rows]


def test_validation_statuses_follow_precedence_order(spark):
    low_confidence_currency = scored("USD", 0.79)
    cases = {
        extraction(error="", merchant=None): "extraction_error",
        extraction(merchant=None, line_items=[]): "missing_required_field",
        extraction(line_items=[], total=12): "missing_line_items",
        extraction(
            total=11.01, currency=low_confidence_currency
        ): "arithmetic_mismatch",
        extraction(line_items=[item(9.99)]): "arithmetic_mismatch",
        extraction(currency=low_confidence_currency): "low_confidence",
        extraction(currency=scored("USD", None)): "low_confidence",
        extraction(currency=scored("USD", "NaN")): "low_confidence",
        extraction(currency=scored("USD", 0.8)): "ready_for_review",
        extraction(
            merchant=" ", subtotal=-10, total=-9, line_items=[item(-10)]
        ): "ready_for_review",
        extraction(
            currency="Dollars", line_items=[item(10, quantity=3, unit_price=1)]
        ): "ready_for_review",
        extraction()[:-1]: "missing_required_field",
        extraction() + " Hope this helps!": "missing_required_field",
        None: "missing_required_field",
    }

    assert [row["validation_status"] for row in validate(spark, cases)] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("strict", "status"), [(False, "ready_for_review"), (True, "arithmetic_mismatch")]
)
def test_null_line_item_amount_fails_validation_only_under_strict_rules(
    spark, strict, status
):
    (receipt,) = validate(
        spark, [extraction(line_items=[item(4), item(None)])], Rules(strict=strict)
    )

    assert (receipt["line_items_total"], receipt["line_items_reconcile"]) == (
        None,
        None,
    )
    assert receipt["validation_status"] == status


def test_line_item_sum_overflow_reports_mismatch_without_raising(spark):
    large_amount = 9 * 10**15
    cases = (
        [large_amount, large_amount],
        [large_amount, large_amount, -large_amount, -large_amount, 10],
    )

    overflow_row, offsetting_row = validate(
        spark, [extraction(line_items=list(map(item, amounts))) for amounts in cases]
    )

    assert (overflow_row["line_items_total"], overflow_row["validation_status"]) == (
        None,
        "arithmetic_mismatch",
    )
    assert (
        offsetting_row["line_items_total"],
        offsetting_row["validation_status"],
    ) == (10, "ready_for_review")


def test_amounts_parse_only_from_json_numbers_or_plain_decimal_strings(spark):
    valid_amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        '"7.1"': "7.10",
        "1.5e2": "150",
        "9" * 16: "9" * 16,
    }
    valid_amounts |= {
        "1234567890123456.78": "1234567890123456.78",
        "1.00499999999999999999": "1.00",
    }
    invalid_amounts = [
        '"1.5e2"',
        '"7,10"',
        '"$7"',
        "true",
        "[7]",
        "1" + "0" * 16,
        "1e999999999",
    ]
    replies = [
        extraction(total="?").replace('"?"', raw_value)
        for raw_value in [*valid_amounts, *invalid_amounts]
    ]

    totals = [row["total"] for row in validate(spark, replies)]

    assert totals == [
        *map(Decimal, valid_amounts.values()),
        *[None] * len(invalid_amounts),
    ]


def test_dates_can_be_partial_but_require_year_month_day_order(spark):
    cases = {
        "2020": date(2020, 1, 1),
        " 2020-3 ": date(2020, 3, 1),
        "2020-3-4T99": date(2020, 3, 4),
        "2020-03-04 at noon": date(2020, 3, 4),
        **dict.fromkeys(
            [
                "03/04/2020",
                "2020-02-30",
                "2020-3T",
                "12020-03-04",
                "0000-01-01",
                "today",
                "",
            ]
        ),
    }

    receipts = validate(spark, [extraction(transaction_date=text) for text in cases])

    assert [row["receipt_date"] for row in receipts] == list(cases.values())


def test_type_mismatch_nulls_only_the_affected_value(spark):
    reply = extraction(
        merchant={"value": {"name": "Inn"}},
        line_items=[7, item(4) | {"quantity": "two"}, item(6)],
    )

    (receipt,) = validate(spark, [reply])

    assert (receipt["merchant"], receipt["total"]) == ('{"name":"Inn"}', 11)
    line_items = [
        (line["quantity"], line["line_total"]) for line in receipt["line_items"]
    ]
    assert line_items == [(None, None), (None, 4), (1, 6)]


def test_non_string_value_in_string_field_becomes_compact_json(spark):
    (receipt,) = validate(spark, [extraction(merchant=["Inn", 1], payment_method=True)])

    assert (receipt["merchant"], receipt["payment_method"]) == ('["Inn",1]', "true")


def test_variant_and_json_string_replies_give_same_results(spark):
    string_df = create_df(
        spark,
        "extraction_replies",
        [extraction_row("a", extraction()), extraction_row("b", None)],
    )
    variant_df = string_df.withColumn(
        "extracted_receipt", F.parse_json("extracted_receipt")
    )

    string_rows, variant_rows = (
        collect_rows(validate_receipts(df).select(*RECEIPT_COLUMNS))
        for df in (string_df, variant_df)
    )

    assert variant_rows == string_rows


def test_filtering_on_status_parses_each_reply_once(spark, datasets):
    extractions_df = spark.read.parquet(
        f"{datasets['awkward']}/extraction_replies.parquet"
    )

    ready_df = validate_receipts(extractions_df).where(
        "validation_status = 'ready_for_review' AND total > 5"
    )

    assert (
        ready_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )
