"""Small synthetic test cases with expected rows computed by hand from each job's rules, including ties and boundaries.

Each case is a function named after its job. It returns the input tables and the expected rows, in column order.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    account_row,
    assert_same_rows,
    assignment_row,
    at,
    decision_row,
    extraction,
    extraction_row,
    file_row,
    item,
    parser_row,
    compute_receipt_id,
    recommendation,
    reply_row,
    collect_rows,
    scored,
    settings_row,
    write_tables,
)
from tillroll.jobs import find_jobs

READY = "ready_for_review"
BANK = "Assets:Bank"
FOOD = "Expenses:Food"
FRUIT = "Expenses:Food:Fruit"
SUNDRIES = "Expenses:Sundries"
SEPTEMBER = date(2026, 9, 1)
OCTOBER = date(2026, 10, 1)
CASES = {}


def case(build):
    CASES[build.__name__] = build
    return build


def extraction_with_total(amount, **changes):
    return extraction(
        **{"subtotal": amount, "tax": 0, "total": amount, "line_items": [item(amount)]}
        | changes
    )


def purchase(
    path, amount=11, account=FOOD, receipt=None, when=at(), score=0.95, **changes
):
    """Return an extraction row and its recommendation. Accounts not in the ``home`` chart are recommended as new."""
    decision = (
        "existing_account" if account in (BANK, FOOD, SUNDRIES) else "new_account"
    )
    return extraction_row(
        path, extraction_with_total(amount, **changes), receipt, when
    ), recommendation(decision, account, score)


def home(*purchases, **extra_rows):
    """Build the input tables for the ``home`` book from the given purchases, appending any extra rows."""
    recommendations = {row["receipt_id"]: reply for row, reply in purchases}
    tables = {
        "extraction_replies": [row for row, _ in purchases],
        "recommendation_replies": [
            reply_row(index, *entry)
            for index, entry in enumerate(recommendations.items())
        ],
        "receipt_assignments": [
            assignment_row(receipt_id) for receipt_id in recommendations
        ],
        "book_settings": [settings_row("home")],
        "book_accounts": [account_row("home", name) for name in (BANK, FOOD, SUNDRIES)],
    }
    return tables | {
        name: tables.get(name, []) + rows for name, rows in extra_rows.items()
    }


def record(record_id, receipt_id=None, account=FOOD, when=at(), **overrides):
    base_row = {
        "record_id": record_id,
        "receipt_id": receipt_id,
        "keyed_at": when,
        "expense_account": account,
    }
    return base_row | {"book_id": "home", "merchant": "Corner Grocer"} | overrides


def numbered(*changes):
    return [
        change | {"change_id": change_id} for change_id, change in enumerate(changes)
    ]


@case
def reference_change_impact():
    tables = home(
        purchase("moved"),
        purchase("closed", account=SUNDRIES),
        purchase("copy", account=SUNDRIES, receipt="closed"),
        purchase("created", account=FRUIT),
        purchase("untouched"),
        assignment_changes=numbered(
            assignment_row("moved", "loses the tie"), assignment_row("moved", "work")
        ),
        book_setting_changes=numbered(
            settings_row("work", "Assets:Card"), settings_row("home", None)
        ),
        book_account_changes=numbered(
            account_row("home", SUNDRIES, active=False),
            account_row("home", FRUIT),
            account_row("work", "Assets:Card"),
        ),
    )
    closed = (
        "closed",
        "home",
        "home",
        SUNDRIES,
        None,
        "reuse",
        None,
        BANK,
        BANK,
        READY,
        "invalid_existing_account",
    )
    manual_status = "needs_manual_categorization"
    return tables, [
        (
            "moved",
            "moved",
            "home",
            "work",
            FOOD,
            None,
            "reuse",
            None,
            BANK,
            "Assets:Card",
            READY,
            manual_status,
        ),
        (
            "created",
            "created",
            "home",
            "home",
            FRUIT,
            None,
            "create",
            None,
            BANK,
            BANK,
            READY,
            "invalid_new_account",
        ),
        ("closed", *closed),
        ("copy", *closed),
    ]


@case
def audit_assignments():
    files = [
        file_row("right.png"),
        file_row("copy.png", upload_book="Home"),
        file_row("loose.png", upload_book=None),
    ]
    files += [
        file_row("new.PDF", b"y"),
        file_row("notes.txt", b"y"),
        file_row("empty.png", b""),
    ]
    assignments = [
        assignment_row(compute_receipt_id(b"x")),
        assignment_row("no such file"),
    ]
    return {"receipt_files": files, "receipt_assignments": assignments}, [
        ("copy.png", compute_receipt_id(b"x"), "Home", "home", "wrong_book"),
        ("new.PDF", compute_receipt_id(b"y"), "home", None, "unassigned"),
    ]


@case
def empty_file_gate():
    files = [
        file_row("a.png"),
        file_row("b.txt"),
        file_row("c.png", modified_at=at(days=1, microseconds=-1)),
    ]
    files += [
        file_row(*file, at(days=1))
        for file in [("d.png", b"x"), ("e.png", b""), ("Z.txt", b"")]
    ]
    return {"receipt_files": files}, [
        (SEPTEMBER, 3, 0, 1, "committed", 2, None),
        (date(2026, 9, 2), 3, 2, 0, "failed", 0, "Z.txt"),
    ]


@case
def duplicate_uploads():
    copies = [
        ("a.png", at(days=1), "home"),
        ("B.png", at(days=2), None),
        ("c.png", at(), "work"),
        ("A.txt", at(), "x"),
    ]
    files = [file_row(path, b"abc", *rest) for path, *rest in copies] + [
        file_row("single.png")
    ]
    return {"receipt_files": files}, [
        (compute_receipt_id(b"abc"), 3, "B.png", 6, 2, at(), at(days=2))
    ]


@case
def book_setup_audit():
    tables = home(
        book_settings=[settings_row("odd", policy="Guard"), settings_row("bare")],
        book_accounts=[
            *(
                account_row("odd", name)
                for name in (FOOD, "Expenses:food ", "Expenses:")
            ),
            account_row("odd", BANK, active=False),
            account_row("bare", BANK) | {"account_type": "Cash"},
        ],
        receipt_assignments=[
            assignment_row(receipt_id, "ghost") for receipt_id in "ab"
        ],
    )
    odd_book_problems = [
        "unknown_policy",
        "bad_payment_account",
        "malformed_name",
        "lookalike_names",
    ]
    other_rows = [("bare", "no_expense_accounts", 0), ("bare", "type_mismatch", 0)]
    other_rows += [("ghost", "no_settings", 2), ("ghost", "no_active_accounts", 2)]
    return tables, [("odd", problem, 0) for problem in odd_book_problems] + other_rows


@case
def account_history():
    states = [
        (True, "lost", 2),
        (False, None, 2),
        (True, None, 1),
        (True, "early", -1),
        (False, None, 3),
    ]
    changes = numbered(
        *(
            account_row("home", FOOD, active, text, at(days=day))
            for active, text, day in states
        )
    )
    return {
        "book_accounts": [account_row("home", FOOD)],
        "book_account_changes": changes + changes[:1],
    }, [
        ("home", FOOD, at(days=-1), at(), "Expenses", "early", True),
        ("home", FOOD, at(), at(days=2), "Expenses", None, True),
        ("home", FOOD, at(days=2), None, "Expenses", None, False),
    ]


@case
def book_status_funnel():
    purchases = [purchase("a", when=at(days=1)), purchase("b", receipt="a")]
    purchases += [purchase("c", tax=1), purchase("d", score=0.79)]
    return home(
        *purchases, extraction_replies=[extraction_row("loose", extraction())]
    ), [
        ("home", "proposal", READY, 2, 1, at(), 0.5),
        ("home", "receipt", "arithmetic_mismatch", 1, 1, at(), 0.25),
        ("home", "proposal", "low_confidence", 1, 1, at(), 0.25),
        ("(unassigned)", "proposal", "missing_receipt_assignment", 1, 1, at(), 1.0),
    ]


@case
def daily_extraction_health():
    replies = [
        (extraction(), 0),
        ('{"error_message": "busy"}', 0),
        (extraction(tax=2), 6),
        (extraction(), 7),
    ]
    rows = [
        extraction_row(str(i), reply, ingested_at=at(days=day))
        for i, (reply, day) in enumerate(replies)
    ]
    return {"extraction_replies": rows}, [
        (SEPTEMBER, 2, 1, 0, 1, 0.475, 1 / 2),
        (date(2026, 9, 7), 1, 0, 1, 0, 0.95, 1 / 3),
        (date(2026, 9, 8), 1, 0, 0, 1, 0.95, 1 / 2),
    ]


@case
def account_policy_report():
    purchases = [
        purchase("a"),
        purchase("b", account=FRUIT),
        purchase("c", account=SUNDRIES),
        purchase("d", receipt="a"),
    ]
    return home(*purchases, book_settings=[settings_row("idle", policy="off")]), [
        ("home", "guard", 3, 1, 1, 1 / 3),
        ("idle", "off", 0, 0, 0, None),
    ]


@case
def review_queue():
    copies = [
        purchase("a2", receipt="a"),
        purchase("a1", -2, receipt="a", when=at(days=1)),
    ]
    common_values = ("Corner Grocer", SEPTEMBER, "USD")
    return home(
        *copies,
        purchase("c", score=0.8),
        purchase("b", account=FRUIT),
        purchase("held", score=0.79),
    ), [
        ("b", "home", 1, "b", at(), *common_values, 1100, FRUIT, "create", BANK),
        ("c", "home", 2, "c", at(), *common_values, 1100, FOOD, "reuse", BANK),
        ("a", "home", 3, "a1", at(days=1), *common_values, -200, FOOD, "reuse", BANK),
    ]


@case
def apply_review_decisions():
    decisions = [
        decision_row(1, "a", "rejected"),
        decision_row(2, "a", "corrected", FRUIT),
        decision_row(3, "a", "corrected", "Expenses:", decided_at=at(days=1)),
        decision_row(4, "b", "approved", book_id="work"),
        decision_row(5, "c", "rejected"),
        decision_row(6, "d", "approved", SUNDRIES),
    ]
    records = [
        record(1, "a", SUNDRIES),
        record(2, "c", FRUIT),
        record(3, None, SUNDRIES),
    ]
    outcomes = {
        "a": (2, "corrected", FRUIT, None),
        "b": (None, "pending", None, 1),
        "c": (5, "rejected", None, None),
        "d": (6, "approved", FOOD, None),
        "e": (None, "pending", None, 2),
    }
    tables = home(
        *map(purchase, outcomes),
        review_decisions=decisions * 2,
        receipt_records=records,
    )
    return tables, [
        (name, "home", "Corner Grocer", 1100, *outcome, FRUIT, 2)
        for name, outcome in outcomes.items()
    ]


@case
def proposed_trial_balance():
    october = {"transaction_date": "2026-10-01"}
    return home(
        purchase("a", 10),
        purchase("b", -3),
        purchase("c", 0, **october),
        purchase("d", 1, currency="EUR"),
    ), [
        ("home", "USD", FOOD, SEPTEMBER, 2, 1000, 300, 700, 700),
        ("home", "USD", BANK, SEPTEMBER, 2, 300, 1000, -700, -700),
        ("home", "USD", FOOD, OCTOBER, 1, 0, 0, 0, 700),
        ("home", "USD", BANK, OCTOBER, 1, 0, 0, 0, -700),
        ("home", "EUR", FOOD, SEPTEMBER, 1, 100, 0, 100, 100),
        ("home", "EUR", BANK, SEPTEMBER, 1, 0, 100, -100, -100),
    ]


@case
def spend_by_account_tree():
    return home(
        purchase("a", 10),
        purchase("b", -3, FRUIT),
        purchase("c", 1, "Expenses:Foodless"),
    ), [
        ("home", "USD", "Expenses", 1, 0, 800, 3),
        ("home", "USD", FOOD, 2, 1000, 700, 2),
        ("home", "USD", FRUIT, 3, -300, -300, 1),
        ("home", "USD", "Expenses:Foodless", 2, 100, 100, 1),
    ]


@case
def new_account_requests():
    purchases = [
        purchase("a", 1, FRUIT, when=at(days=1)),
        purchase("b", 1, FRUIT),
        purchase("c", 1, "Expenses:FOOD "),
    ]
    return home(
        *purchases,
        purchase("reused"),
        book_accounts=[account_row("home", FRUIT, active=False)],
    ), [
        ("home", FRUIT, 2, at(), True, FOOD, None),
        ("home", "Expenses:FOOD ", 1, at(), False, None, FOOD),
    ]


@case
def top_merchants_per_book():
    refund = purchase("y", -2, merchant="the inn", transaction_date="2026-10")
    inn_purchases = [purchase("x", 9, merchant=" The\xa0 INN"), refund]
    tied_purchases = [purchase(name, 5, merchant=name) for name in "edcba"]
    return home(*inn_purchases, *tied_purchases, purchase("blank", 99, merchant=" ")), [
        ("home", "USD", "the inn", 1, 700, 2, OCTOBER),
        *(
            ("home", "USD", name, rank, 500, 1, SEPTEMBER)
            for rank, name in enumerate("abcd", start=2)
        ),
    ]


@case
def merchant_history_rules():
    revisions = [record(1, "a", FOOD), record(2, "a", SUNDRIES)]
    ignored = [
        record(4, account=None),
        record(5, book_id="work"),
        record(6, merchant=" "),
        record(7, merchant=""),
    ]
    records = [*revisions, record(3, merchant=" CORNER  grocer"), *ignored]
    return {"receipt_records": records}, [("home", "corner grocer", FOOD, 1, 2, 0.5)]


@case
def categorize_by_merchant_history():
    purchases = [
        purchase("first"),
        purchase("own", when=at(days=2)),
        purchase("other", when=at(days=2)),
    ]
    records = [
        record(1),
        record(2, account=SUNDRIES),
        record(3, "own", when=at(days=1)),
    ]
    ineligible_records = [
        record(4, account=FRUIT, when=at(days=1)),
        record(5, when=at(days=1), book_id="work"),
    ]
    return home(*purchases, receipt_records=records + ineligible_records), [
        ("first", "first", "home", "corner grocer", None, None),
        ("own", "own", "home", "corner grocer", SUNDRIES, 2),
        ("other", "other", "home", "corner grocer", FOOD, 3),
    ]


@case
def review_audit_sample():
    rows = [extraction_row(f"{i:02}", extraction()) for i in range(21)]
    rows += [
        extraction_row("copy", None, "00"),
        extraction_row("late", extraction(), ingested_at=at(days=30)),
    ]
    sampled = [(f"{i:02}", f"{i:02}", SEPTEMBER, READY, 21, 1.05) for i in range(20)]
    return {"extraction_replies": rows}, [
        *sampled,
        ("late", "late", OCTOBER, READY, 1, 1.0),
    ]


@case
def diagnose_arithmetic():
    replies = {
        "rounded": extraction(
            line_items=[item(1.01, quantity=0.5, unit_price=2.01), item(8.99)]
        ),
        "mispriced": extraction(
            line_items=[item(4), item(6, quantity=2, unit_price=3.01)]
        ),
        "gaps": extraction(subtotal=9.99),
        "unknown": extraction(total=None),
    }
    return {
        "extraction_replies": [extraction_row(*entry) for entry in replies.items()]
    }, [
        ("mispriced", "mispriced", READY, 0, 0, 1, 2),
        (
            "gaps",
            "gaps",
            "arithmetic_mismatch",
            Decimal("0.01"),
            Decimal("0.01"),
            0,
            None,
        ),
    ]


@case
def citation_audit():
    cited = {
        "merchant": ("INN", [0]),
        "subtotal": (-1000, [9, 1]),
        "tax": (1, [9]),
        "total": (11, []),
    }
    reply = extraction(
        **{name: scored(value, cites=ids) for name, (value, ids) in cited.items()},
        payment_method=None,
    )
    reply_without_document = json.dumps({"response": {"total": scored(1)}})
    tables = {
        "extraction_replies": [
            extraction_row("a", reply),
            extraction_row("b", reply_without_document),
        ],
        "parser_replies": [parser_row("a", ["The Inn", "SUBTOTAL -1,000.00"])],
    }
    verdicts = zip(cited, ["unsupported", "supported", "dangling", "uncited"])
    return tables, [
        *(("a", name, "a", verdict) for name, verdict in verdicts),
        ("b", "total", "b", "no_document"),
    ]


def comparison_tables():
    replies = {
        "right": extraction(total=scored(11, 1)),
        "wrong": extraction(total=scored(71, 0.9)),
        "edge": extraction(total=scored(11, 0.8)),
        "missing": extraction(total=None, version=None),
        "unusable": extraction(),
    }
    totals = ["11.000", "11", "1100e-2", "11", "$11"]
    records = [
        record(i, name, merchant=" ", total=total)
        for i, (name, total) in enumerate(zip(replies, totals), 1)
    ]
    records.append(record(0, "right", total="12"))
    return {
        "extraction_replies": [extraction_row(*entry) for entry in replies.items()],
        "receipt_records": records,
    }


@case
def extraction_accuracy():
    return comparison_tables(), [
        ("2.1", "total", 3, 0, 2, 2 / 3),
        ("unknown", "total", 1, 1, 0, 0.0),
    ]


@case
def confidence_calibration():
    return comparison_tables(), [
        ("total", 9, 2, 1, 0.5, 0.95, 0.405),
        ("total", 8, 1, 1, 1.0, 0.8, 0.04),
    ]


@case
def confidence_threshold_sweep():
    low_confidence_purchase = purchase("blurred", merchant=scored("Inn", 0.57))
    tables = home(
        low_confidence_purchase,
        purchase("unsure", score=0.7),
        purchase("wrong sum", tax=1),
    )
    threshold_ranges = [
        (range(50, 58), 2, 2),
        (range(58, 71), 1, 1),
        (range(71, 96), 1, 0),
        (range(96, 101), 0, 0),
    ]
    return tables, [
        (threshold, *counts)
        for thresholds, *counts in threshold_ranges
        for threshold in thresholds
    ]


@case
def recommendation_agreement():
    pairs = {
        "same": (FOOD, FOOD),
        "below": (FRUIT, FOOD),
        "above": (FOOD, FRUIT),
        "refused": ("Pets", FOOD),
    }
    pairs |= {"prefix": (FOOD, "Expenses:Foodless"), "untyped": (FOOD, None)}
    purchases = [
        purchase(name, account=recommended) for name, (recommended, _) in pairs.items()
    ]
    records = [
        record(record_id, name, actual)
        for record_id, (name, (_, actual)) in enumerate(pairs.items())
    ]
    return home(*purchases, receipt_records=records), [("home", 5, 1, 1, 2, 1, 0.25)]


@case
def unusual_receipt_totals():
    totals = [0, 9, 9, 10, 10, 10, 11, 11, 20, 20.01]
    rows = [
        extraction_row(f"a{i}", extraction_with_total(total))
        for i, total in enumerate(totals)
    ]
    small_sample = [
        extraction_row(f"b{i}", extraction_with_total(total, currency="EUR"))
        for i, total in enumerate(totals[1:])
    ]
    return {"extraction_replies": rows + small_sample}, [
        ("a9", "corner grocer", "USD", Decimal("20.01"), 10, 1, 10)
    ]


@case
def ledger_rule_conflicts():
    invalid = [
        purchase("negative_amount", line_items=[item(12), item(-1)]),
        purchase("missing_line_total", line_items=[item(None)]),
        purchase("fraction_of_cent", total=11.004),
        purchase("blank_merchant", merchant="\N{IDEOGRAPHIC SPACE}"),
        purchase("not_an_expense_account", account=BANK),
    ]
    return home(*invalid, purchase("sound", total="11.000")), [
        (*[row["source_path"]] * 3, "home") for row, _ in invalid
    ]


@case
def export_ready_proposals():
    rejected = [
        purchase("refund", -1),
        purchase("blank", merchant=" "),
        purchase("bank", account=BANK),
    ]
    postings = [{"account": FOOD, "amount": 1100}, {"account": BANK, "amount": -1100}]
    payload = json.dumps(
        {"date": "2026-09-01", "description": "Inn", "postings": postings},
        separators=(",", ":"),
    )
    return home(
        purchase("a", merchant=" Inn\t"), purchase("copy", 5, receipt="a"), *rejected
    ), [("a", "home", payload)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    jobs = find_jobs()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(name):
        return collect_rows(
            jobs[name](
                spark.newSession(), write_tables(base_dir / name, **CASES[name]()[0])
            )
        )

    job_names = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.function is test_worked_example
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("job", CASES)
def test_worked_example(results, job):
    rows, (_, expected) = results[job].result(), CASES[job]()

    assert_same_rows(
        rows, [dict(zip(rows[0], values, strict=True)) for values in expected]
    )
