"""Synthetic input tables dominated by edge cases: malformed JSON, nulls, ties, duplicates and hot keys."""

import json
import random

from tests.support import (
    SEPARATOR_LINE,
    account_row,
    assignment_row,
    at,
    decision_row,
    extraction,
    extraction_row,
    file_row,
    item,
    parser_row,
    pdf,
    receipt_lines,
    compute_receipt_id,
    recommendation,
    reply_row,
    reread_row,
    scored,
    settings_row,
)

FILE_NAMES = ["a.png", "B.JPG", "c d.jpeg", "領収書%20#.pdf", ".pdf"] * 5 + [
    "e.pdf ",
    "f.pdf\n",
    "png",
    "g.",
]
BOOKS = ["hot"] * 8 + [
    "narrow",
    "narrow",
    "Hot",
    "no-settings",
    "all-closed",
    "bad-payment",
    "unknown",
]
ACCOUNT_NAMES = [
    "Expenses:Food",
    "Expenses:Food:Fruit",
    "Expenses:Sundries",
    "Expenses:Café",
    "Expenses:food ",
    "Expenses:Closed",
    "Expenses::Old",
    "Expenses",
    "Assets:Bank",
    'Expenses:"Odd" \\ One',
]
NEW_ACCOUNTS = [
    "Expenses:Food:Fruit:Dried",
    "Expenses:FOOD",
    "Expenses: ",
    "Expenses:Pets\n",
    "Expenses:",
    "",
    None,
]
MERCHANTS = ["Corner Grocer"] * 12 + [
    "CORNER\u00a0 grocer ",
    "Corner Grocr",
    "Corner Gr0cr",
    "Cornet Gr0cr",
    "Café Olé",
    "Cafe Olé",
    "Café Ol🙂",
    "Inn",
    "Ann",
    "",
    "\u3000",
    '\tBob\'s "Bar" \\',
]
AMOUNT_TEXTS = [
    " 11.00\u2003",
    "11.000",
    "11.005",
    "$11",
    "11,00",
    "1100e-2",
    "1_1",
    "-0.00",
    "-11",
    "+11.",
    ".5",
    ".",
    "",
    "NaN",
    "-inf",
    "1e400",
    "1e-400",
    "0e999",
    "92233720368547758.07",
    "92233720368547758.08",
    "١١",
    None,
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    '{"metadata":{"vers',
    '{"response":[1]}',
    "{} and more",
    "{'a':1}",
]
# Suffixes that, appended to a valid JSON object, close or extend any wrapper it is parsed in.
JSON_SUFFIXES = [
    ',"note":"x"',
    ',"complete":true} junk',
    ",{}",
    "]} junk",
    '],"body":[{},{}',
    "]",
    "}",
]
MALFORMED_JSON += [extraction() + suffix for suffix in JSON_SUFFIXES[:2]]
EDGE_CASE_HEADERS = {
    "merchant": [
        None,
        12,
        scored("Corner Grocer", None),
        scored("Corner Grocer", "0.9"),
        scored("x", "high"),
    ],
    "transaction_date": [
        "2026",
        "2026-9",
        " 2026-9-2 ",
        "2026-9-2T10:00",
        "2026-02-30",
        "9/2/2026",
        "2026-9 x",
        2026,
    ],
    "currency": [
        "EUR",
        "usd",
        "OTHER",
        None,
        scored("USD", 0.8),
        scored("USD", 0.79),
        scored("USD", 0.57),
    ],
    "subtotal": [
        "10.00",
        10.004,
        9.995,
        "$10",
        "1,0",
        10**17,
        None,
        True,
        scored(10, 1, []),
    ],
    "tax": [
        None,
        1.01,
        scored(1, 0.9, [99]),
        scored(1, 0.9, [6, 7]),
        {"value": 1, "citation_ids": "6"},
    ],
    "total": [None, "11", 11.005, "11e0", 11.01, scored(11, 0.3, [7])],
    "payment_method": ["", None, ["Cash"], scored("Debit", 0.9, [8])],
    "line_items": [
        [],
        None,
        {},
        "none",
        [None],
        [{}, item(10)],
        [7, item(10)],
        [item("n/a"), item(4, None)],
        [item(12, "Olé éclair", 3, 4.01), item(-2, "COUPON")],
        [item(9 * 10**15), item(9 * 10**15)],
        [item(10, "TONER, gloves & rice", 0.333, 30.015)],
    ],
}
EDGE_CASE_LINES = [
    "Receipt #a12",
    "Receipt #B7 ",
    "service: pickup",
    "Service: drive-in",
    "Service: ",
    "Card ****1234",
    "CARD ****9876",
    "Card ****12345",
    "gst 8.255% 1",
    "TAX 1234%",
    None,
]
EDGE_CASE_RECEIPTS = [
    [
        "",
        "  Café Olé  ",
        "DATE: 02.09.2026",
        SEPARATOR_LINE,
        "0.5 x (A\\B) @ 2,000  1,000",
        "TOTAL KIT",
        SEPARATOR_LINE,
        "Total  -€5.00",
    ],
    [
        "Inn",
        "Date: 02/30/2026",
        "Date: 02/03/2026",
        SEPARATOR_LINE,
        SEPARATOR_LINE,
        "TAXI  3.00",
        "VAT 7%",
        "TOTAL  $1",
        "Paid by:",
    ],
    ["No rules", "SUBTOTAL  1.00", "TOTAL  CHF 1.00", "Paid by:  Gift card "],
    [
        *receipt_lines()[:-2],
        "TOTAL  CHF 11.00",
        "Total saved today  1.00",
        "paid by: Cash",
    ],
    [""],
]


def _random_timestamp(rng):
    days = rng.choice([-1, 0, 0, 0, 3, 30, 31])
    return at(
        days=days, minutes=10 * rng.randrange(14), microseconds=rng.choice([0, 0, 1])
    )


def _random_files(rng):
    files = []
    for i in range(420):
        if rng.random() < 0.2:
            default_lines = receipt_lines(
                rng.choice(["Corner Grocer", "Corner Grocr", "Café Olé"]),
                day=rng.randint(1, 6),
            )
            lines = (
                rng.choice(EDGE_CASE_RECEIPTS)
                if rng.random() < 0.4
                else [*default_lines, f"No. {i}"]
            )
            content = pdf(lines, deflate=rng.random() < 0.5)[
                : rng.choice([None] * 7 + [-9])
            ]
        else:
            content = rng.choices(
                [b"the same picture", b"picture %d" % rng.randrange(500), b""],
                [35, 64, 1],
            )[0]
        name = rng.choice(FILE_NAMES)
        files.append(
            file_row(
                f"/in.png/{i}/{name}",
                content,
                _random_timestamp(rng),
                rng.choice([*BOOKS, None]),
            )
        )
    return [*files, file_row("no-folder.png"), file_row("empty.txt", b"", at(days=3))]


def _random_extraction(rng):
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_JSON)
    subtotal = rng.choice([10, 7, 9, 8, 11, 12, 13, -10, 900])
    fields = {
        "merchant": rng.choice(MERCHANTS),
        "transaction_date": f"2026-{rng.choice([8, 9, 9]):02d}-{rng.randint(1, 9):02d}",
    }
    if rng.random() < 0.6:
        fields |= {
            "subtotal": subtotal,
            "total": subtotal + 1,
            "line_items": [item(subtotal)],
        }
    else:
        name = rng.choice([*EDGE_CASE_HEADERS, "line_items"])
        fields[name] = rng.choice(EDGE_CASE_HEADERS[name])
    return extraction(
        rng.choice([None] * 40 + ["", "timed out"]),
        rng.choice(["2.1", "2.0", None]),
        **fields,
    )


def _random_parser_row(rng, path, **lineage):
    lines = [*receipt_lines(items=["RICE 10.00"]), *rng.sample(EDGE_CASE_LINES, 3)]
    error = rng.choice(
        [None] * 12 + ["", "too dark", [], [{"page": 1, "message": "torn"}]]
    )
    row = parser_row(path, rng.choice([lines] * 9 + [[]]), error, **lineage)
    malformed = rng.choice(
        [
            *MALFORMED_JSON,
            json.dumps({"elements": {"id": 0}}),
            json.dumps({"elements": [None, 3]}),
        ]
    )
    return row | {"parsed_document": malformed} if rng.random() < 0.1 else row


def _random_recommendation(rng):
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_JSON)
    decision = rng.choice(
        ["existing_account"] * 14
        + ["new_account"] * 10
        + ["uncertain", "reuse", "", None]
    )
    account = rng.choice(
        ACCOUNT_NAMES + NEW_ACCOUNTS * 2
        if decision == "new_account"
        else [*ACCOUNT_NAMES, None]
    )
    scores = (rng.choice([0.95] * 16 + [0.8, 0.79, 0.57, 1, None]) for _ in range(2))
    return recommendation(
        decision, account, *scores, error=rng.choice([None] * 30 + [""])
    )


def _random_record(rng, record_id, receipt_id, book_id):
    def fuzz_amount(default):
        return rng.choice(AMOUNT_TEXTS) if rng.random() < 0.15 else default

    descriptions = ["Rice", "éclair 2go", None]
    items = [
        {"description": rng.choice(descriptions), "line_total": fuzz_amount(amount)}
        for amount in ("4", "6.0")
    ]
    return {
        "record_id": record_id,
        "receipt_id": rng.choice([receipt_id] * 4 + [None]),
        "keyed_at": _random_timestamp(rng),
        "merchant": rng.choice([*MERCHANTS, None, "\x1c Inn\x85"]),
        "purchase_date": rng.choice(
            ["2026-09-01", "2026-09-02", "2026-9-1", "2026-02-30", None]
        ),
        "currency": rng.choice(["USD", "USD", "CHF", " ", None]),
        "subtotal": fuzz_amount("10.00"),
        "tax": fuzz_amount("1"),
        "total": fuzz_amount("11.00"),
        "payment_method": rng.choice([" DEBIT", "Cash", None]),
        "book_id": rng.choice([book_id] * 9 + [None]),
        "line_items": rng.choice(
            [items] * 12 + [None, [], [None], [{"line_total": "9e16"}] * 2]
        ),
        "payment_account": rng.choice(["Assets:Bank", None]),
        "expense_account": rng.choice(["Expenses:Food"] * 5 + [*ACCOUNT_NAMES, None]),
    }


def _random_change_feed(rng, rows):
    """Convert rows to a change feed with out-of-order change IDs, occasional null fields and duplicates."""
    changes = []
    for change_id, row in zip(rng.sample(range(len(rows)), len(rows)), rows):
        null_override = (
            {rng.choice([name for name in row if not name.endswith("_at")]): None}
            if rng.random() < 0.2
            else {}
        )
        changes += [{"change_id": change_id} | row | null_override] * rng.choice(
            [1, 1, 2]
        )
    return changes


def _random_decisions(rng, book_by_receipt):
    rows = [
        decision_row(
            i,
            receipt_id,
            verdict,
            rng.choice(NEW_ACCOUNTS),
            book,
            _random_timestamp(rng),
        )
        for i, receipt_id in enumerate(
            rng.choices([*book_by_receipt, None, "unknown"], k=350)
        )
        for verdict in [
            rng.choice(
                ["approved", "corrected", "rejected"] * 3
                + ["Approved", "rejected ", None]
            )
        ]
        for book in [
            rng.choice([book_by_receipt.get(receipt_id)] * 8 + ["narrow", None])
        ]
    ]
    return rows + rng.sample(rows, 30)


def _random_rereads(rng, receipt_ids):
    rows = []
    for i, receipt_id in enumerate(rng.choices(receipt_ids, k=500)):
        row = reread_row(
            i,
            receipt_id,
            rng.choice(["2.1", "2.1", "2.10", "10.0", "2.0", "v2", None]),
            _random_timestamp(rng),
        )
        malformed_override = {
            rng.choice(["parsed_document", "extracted_receipt"]): rng.choice(
                MALFORMED_JSON
            )
        }
        rows.append(
            row
            | rng.choice(
                [
                    {},
                    {},
                    malformed_override,
                    {"extracted_receipt": _random_extraction(rng)},
                ]
            )
        )
    return rows + rng.sample(rows, 30)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    files = _random_files(rng)
    images = [
        {
            "path": row["file_path"],
            "receipt_id": compute_receipt_id(row["content"]),
            "ingested_at": row["modified_at"],
        }
        for row in files
        if not row["content"].endswith(b"%%EOF\n")
    ]
    book_by_receipt = {
        compute_receipt_id(row["content"]): rng.choice(BOOKS) for row in files
    }
    book_by_receipt[compute_receipt_id(b"the same picture")] = "hot"
    receipt_ids = [compute_receipt_id(row["content"]) for row in files]
    replies = [
        reply_row(
            i,
            receipt_id,
            _random_recommendation(rng),
            rng.choice([book_by_receipt[receipt_id]] * 9 + ["narrow"]),
            _random_timestamp(rng),
        )
        for i, receipt_id in enumerate(rng.choices(receipt_ids, k=900))
    ]
    accounts = [
        account_row("hot", name, "Closed" not in name, rng.choice([None, "", "a\nb"]))
        for name in ACCOUNT_NAMES
    ]
    accounts += [
        account_row(book, "Assets:Bank", book != "all-closed")
        for book in ("narrow", "Hot", "all-closed")
    ]
    for book in ("no-settings", "bad-payment"):
        accounts.append(account_row(book, "Expenses:Food") | {"account_type": "Cost"})
    tables = {
        "receipt_files": files,
        "parser_replies": [
            _random_parser_row(rng, **image) for image in images if rng.random() < 0.9
        ],
        "extraction_replies": [
            extraction_row(reply=_random_extraction(rng), **row)
            for row in images
            if rng.random() < 0.9
        ],
        "recommendation_replies": replies + rng.sample(replies, 40),
        "receipt_records": [
            _random_record(rng, i, receipt_id, book_by_receipt[receipt_id])
            for i, receipt_id in enumerate(rng.choices(receipt_ids, k=400))
        ],
        "book_settings": [
            settings_row(book)
            for book in ("hot", "narrow", "all-closed", "bad-payment")
        ]
        + [settings_row("Hot", policy="Strict")],
        "book_accounts": accounts,
        "receipt_assignments": [
            assignment_row(*pair, _random_timestamp(rng))
            for pair in book_by_receipt.items()
            if rng.random() < 0.95
        ],
        "book_setting_changes": _random_change_feed(
            rng,
            [
                settings_row(
                    rng.choice(BOOKS[7:]),
                    rng.choice(ACCOUNT_NAMES),
                    "off",
                    _random_timestamp(rng),
                )
                for _ in range(8)
            ],
        ),
        "book_account_changes": _random_change_feed(
            rng,
            [
                account_row(
                    rng.choice(BOOKS),
                    name,
                    rng.random() < 0.7,
                    rng.choice([None, "x"]),
                    _random_timestamp(rng),
                )
                for name in rng.choices(
                    ["Expenses:Food"] * 8 + ACCOUNT_NAMES[:-2], k=150
                )
            ],
        ),
        "assignment_changes": _random_change_feed(
            rng,
            [
                assignment_row(
                    rng.choice([*receipt_ids, *"abcdefgh"]),
                    rng.choice(BOOKS),
                    _random_timestamp(rng),
                )
                for _ in range(120)
            ],
        ),
        "category_keywords": [
            {"keyword": keyword, "category": f"Expenses:{category}"}
            for keyword, category in [
                ("rice", "Food:Grain"),
                ("Rice", "Food:Grain"),
                ("pears", "Food:Fruit"),
                ("pears", "Food:Fruit"),
                ("olé", "Café"),
                ("éclair", "Café"),
                ("toner", "Foodless"),
                ("gloves", "Foodless"),
                ("inn", "Closed"),
            ]
        ],
    }
    return tables | {
        "review_decisions": _random_decisions(rng, book_by_receipt),
        "reread_replies": _random_rereads(rng, receipt_ids),
    }
