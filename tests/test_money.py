import json
from decimal import Decimal, InvalidOperation
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import (
    account_row,
    index_by_key,
    create_df,
    recommendation,
    reply_row,
    collect_rows,
)
from tillroll.operators import ledger
from tillroll.operators.proposals import get_latest_recommendations
from tillroll.plans.handover import export_payloads
from tillroll.sources.stored import StoredTable

AMOUNTS = {
    "0": 0,
    "12.34": 1234,
    "100": 10000,
    "1.2300": 123,
    "-0.00": 0,
    "\u3000 7.10\n": 710,
    "710e-2": 710,
    "1_250.00": 125000,
    "0e99999999999999999999": 0,
    "92233720368547758.07": 2**63 - 1,
    "92233720368547758.08": "too_large",
    "1e99999999999999999999": "too_large",
    "12.345": "fraction_of_cent",
    "1." + "0" * 60 + "1": "fraction_of_cent",
    "-1.00": "negative_or_not_finite",
    "-0.001": "negative_or_not_finite",
    "+sNaN": "negative_or_not_finite",
    "not money": "invalid_amount",
    "7,10": "invalid_amount",
    "1e": "invalid_amount",
    None: "invalid_amount",
}


def convert(spark, raw_values):
    converted_df = ledger.amounts_to_cents(
        spark.createDataFrame([(value,) for value in raw_values], "raw_value STRING")
    )
    rows = collect_rows(converted_df)
    assert all((row["cents"] is None) != (row["error"] is None) for row in rows)
    return {row["raw_value"]: row["error"] or row["cents"] for row in rows}


def convert_with_decimal(raw_value):
    try:
        cents = Fraction(Decimal(raw_value)) * 100
    except InvalidOperation:
        return "invalid_amount"
    if cents < 0:
        return "negative_or_not_finite"
    if cents.denominator > 1:
        return "fraction_of_cent"
    return "too_large" if cents >= 2**63 else int(cents)


def record(
    record_id,
    subtotal="20.15",
    tax="1.61",
    total="21.76",
    items=("12.00", "8.15"),
    **overrides,
):
    amounts = {
        "subtotal": subtotal,
        "tax": tax,
        "total": total,
        "line_items": [{"line_total": cost} for cost in items],
    }
    accounts = {"expense_account": "Expenses:Food", "payment_account": "Assets:Bank"}
    return {
        "record_id": record_id,
        "merchant": "Grocer",
        "purchase_date": "2026-09-14",
        **amounts,
        **accounts,
        **overrides,
    }


def test_amounts_to_cents_returns_exact_cents_or_first_error(spark):
    assert convert(spark, AMOUNTS) == AMOUNTS


NUMBER_LIKE = st.from_regex(
    r" ?[+-]?[019_]{0,20}\.?[05]{0,6}([eE][+-]?[0-9]{0,2})? ?", fullmatch=True
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(NUMBER_LIKE, min_size=60, max_size=80))
def test_cents_match_exact_decimal_arithmetic(spark, texts):
    assert convert(spark, texts) == {text: convert_with_decimal(text) for text in texts}


def test_totals_and_line_items_must_reconcile_exactly(spark):
    max_amount = "92233720368547758.07"
    cases = [
        (record(0), (True, True, True, None)),
        (record(1, total="21.77"), (False, True, False, None)),
        (record(2, items=["20.14"]), (True, False, False, None)),
        (record(3, "0", "0", "0", []), (True, True, True, None)),
        (record(4, tax="1.615", total="free"), (None, None, False, "fraction_of_cent")),
        (record(5, items=[max_amount, "0.01"]), (None, None, False, "too_large")),
        (
            record(6, max_amount, max_amount, max_amount, [max_amount]),
            (False, True, False, None),
        ),
    ]
    results = index_by_key(
        ledger.validate_amounts(
            create_df(spark, "receipt_records", [row for row, _ in cases])
        ),
        "record_id",
    )

    for row, expected in cases:
        result = results[row["record_id"]]
        assert (
            tuple(
                map(
                    result.get,
                    ("totals_reconcile", "line_items_reconcile", "valid", "error"),
                )
            )
            == expected
        )


@pytest.mark.parametrize("merchant", [None, "", "\u00a0\u3000\x1f\t"])
def test_blank_merchant_is_rejected_but_invalid_total_takes_precedence(spark, merchant):
    records_df = create_df(
        spark,
        "receipt_records",
        [record(0, merchant=merchant), record(1, total="-1", merchant=merchant)],
    )

    errors = index_by_key(ledger.propose_expenses(records_df), "record_id", "error")

    assert errors == {0: "blank_merchant", 1: "negative_or_not_finite"}


def test_recommendations_are_validated_against_ledger_rules(spark):
    cases = {
        ("existing_account", "Expenses:Food"): "reuse",
        ("existing_account", "Expenses:Groceries"): ledger.UNKNOWN_ACCOUNT,
        ("existing_account", "Expenses:Elsewhere"): ledger.UNKNOWN_ACCOUNT,
        ("existing_account", "Assets:Bank"): ledger.NOT_AN_EXPENSE,
        ("new_account", "Expenses:Pets:Vet"): "create",
        ("new_account", "Expenses:Food"): ledger.ACCOUNT_EXISTS,
        **{
            ("new_account", name): ledger.MALFORMED_ACCOUNT
            for name in ("Assets:Bank", "Expenses", "Expenses::A", "")
        },
        ("uncertain", "Expenses:Food"): ledger.NO_DECISION,
    }
    replies = [
        reply_row(index, str(case), recommendation(*case))
        for index, case in enumerate(cases)
    ]
    accounts = [
        account_row("home", "Expenses:Food"),
        account_row("home", "Assets:Bank"),
    ]
    accounts.append(account_row("other", "Expenses:Elsewhere"))

    latest_df = get_latest_recommendations(
        create_df(spark, "recommendation_replies", replies)
    )
    validated_rows = collect_rows(
        ledger.validate_recommendations(
            latest_df, create_df(spark, "book_accounts", accounts)
        )
    )

    results = {
        row["receipt_id"]: row["account_action"] or row["error"]
        for row in validated_rows
    }
    assert results == {str(case): expected for case, expected in cases.items()}


def test_export_writes_ledger_payloads_and_overwrites_on_rerun(spark, tmp_path):
    rows = [
        record(0, merchant=" Grocer\u00a0", payment_account=None),
        record(1, total="1"),
        record(2, merchant=" "),
    ]
    payloads_df = ledger.build_record_payloads(
        create_df(spark, "receipt_records", rows)
    )

    export_payloads(payloads_df, "record_id", str(tmp_path))
    exported_df = export_payloads(payloads_df, "record_id", str(tmp_path))

    (line,) = spark.read.text(exported_df.inputFiles()).collect()
    assert json.loads(line.value)["payload"] == {
        "date": "2026-09-14",
        "description": "Grocer",
        "postings": [
            {"account": "Expenses:Food", "amount": 2176},
            {"account": None, "amount": -2176},
        ],
    }
    rejected_df = StoredTable(spark, f"{tmp_path}/refused").read()
    assert index_by_key(rejected_df, "record_id", "error") == {
        1: "arithmetic_mismatch",
        2: "blank_merchant",
    }
