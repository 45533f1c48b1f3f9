"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

import itertools
import json
import re
import zlib
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

import regex

from tests.support import (
    index_by_key,
    extraction_row,
    read_table,
    compute_receipt_id,
    scored,
    sql_rows,
)


def accepted_files(data_dir):
    return [
        row
        for row in read_table(data_dir, "receipt_files")
        if row["size_bytes"] > 0
        and row["file_path"].lower().endswith((".png", ".jpg", ".jpeg", ".pdf"))
    ]


def extract_pdf_lines(content):
    """Return the lines of a text PDF, or [] for any other file. Assumes page streams are numbered in page order."""
    if not content.startswith(b"%PDF-") or b"%%EOF" not in content:
        return []
    pages = {}
    for match in re.finditer(
        rb"(\d+) 0 obj\n<<(/Filter/FlateDecode)?/Length (\d+)>>\nstream\n", content
    ):
        data = content[match.end() :][: int(match[3])]
        pages[int(match[1])] = zlib.decompress(data) if match[2] else data
    raw_lines = (
        text
        for object_id in sorted(pages)
        for text in re.findall(rb"\((.*)\) Tj", pages[object_id])
    )
    unescaped_lines = (
        re.sub(rb"\\([()])|(\\\\)", rb"\1\2", text).decode("unicode_escape")
        for text in raw_lines
    )
    return [text.encode("latin-1").decode("cp1252") for text in unescaped_lines]


def _amount(text):
    digits = re.sub("[$€£¥,]", "", text)
    return Decimal(digits) if re.fullmatch(r"-?\d+(\.\d+)?", digits) else None


def _words_after_label(lines, label):
    return next(
        (
            line[match.end() :].split()
            for line in lines
            if (match := re.match(label, line, re.I))
        ),
        [],
    )


def _parse_date(words):
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"):
        with suppress(ValueError, IndexError):
            return datetime.strptime(words[0], date_format).date()
    return None


def _parse_item(line):
    rest, _, total = line.rpartition("  ") if "  " in line else (line, "", "")
    rest, _, price = rest.rstrip().partition(" @ ")
    quantity, _, description = (
        rest.partition(" x ") if " x " in rest else ("1", "", rest)
    )
    amounts = {
        "quantity": Decimal(quantity),
        "unit_price": _amount(price),
        "line_total": _amount(total),
    }
    return {"description": description, **amounts}


def _parse_currency(words):
    if len(words) == 2:
        return (
            words[0]
            if words[0] in ("USD", "EUR", "GBP", "CAD", "AUD", "JPY")
            else "OTHER"
        )
    return next(
        (
            code
            for symbol, code in zip("€£¥", ("EUR", "GBP", "JPY"))
            if symbol in "".join(words)
        ),
        None,
    )


def parse_receipt_fields(lines):
    lines = [line.strip() for line in lines]
    separators = [index for index, line in enumerate(lines) if set(line) == {"-"}]
    body, footer = (
        (lines[separators[0] + 1 : separators[1]], lines[separators[1] + 1 :])
        if len(separators) > 1
        else ([], [])
    )
    labels = {"subtotal": r"subtotal\b", "tax": r"(tax|vat|gst)\b", "total": r"total\b"}
    return {
        "merchant": next(filter(None, lines), None),
        "receipt_date": _parse_date(_words_after_label(lines, "date:")),
        "currency": _parse_currency(_words_after_label(footer, labels["total"])),
        **{
            name: _amount("".join(_words_after_label(footer, label)[-1:]))
            for name, label in labels.items()
        },
        "payment_method": " ".join(_words_after_label(lines, "paid by:")) or None,
        "line_items": [_parse_item(line) for line in body],
    }


def text_pdf_fields(data_dir):
    return [
        {
            "source_path": row["file_path"],
            "receipt_id": compute_receipt_id(row["content"]),
            **parse_receipt_fields(lines),
        }
        for row in accepted_files(data_dir)
        if (lines := extract_pdf_lines(row["content"]))
    ]


def text_pdf_extractions(data_dir):
    """Parse the text PDFs into rows with the ``extraction_replies`` schema."""
    rows = []
    for fields in text_pdf_fields(data_dir):
        response = {
            name.replace("receipt_date", "transaction_date"): scored(value)
            for name, value in fields.items()
        }
        response["line_items"] = [
            dict(zip(item, map(scored, item.values()))) for item in fields["line_items"]
        ]
        reply = json.dumps({"response": response}, default=str)
        rows.append(extraction_row(fields["source_path"], reply, fields["receipt_id"]))
    return rows


def all_extractions(data_dir):
    """Return one extraction per accepted file: the parsed text PDF, falling back to the stored reply, then an error."""
    extractions = read_table(data_dir, "extraction_replies") + text_pdf_extractions(
        data_dir
    )
    replies = {row["source_path"]: row["extracted_receipt"] for row in extractions}
    error_reply = json.dumps({"error_message": "none"})
    return [
        extraction_row(
            row["file_path"],
            replies.get(row["file_path"], error_reply),
            compute_receipt_id(row["content"]),
        )
        for row in accepted_files(data_dir)
    ]


def outcomes(data_dir, columns, **replaced):
    """Return ``columns`` from receipts left-joined to proposals, computed in SQL with ``replaced`` table overrides."""
    proposals = index_by_key(
        sql_rows(data_dir, "build_ledger_proposals", **replaced), "source_path"
    )
    receipts = sql_rows(data_dir, "validate_receipts", **replaced)
    joined = (
        receipt | proposals.get(receipt["source_path"], {}) for receipt in receipts
    )
    return [{column: row.get(column) for column in columns} for row in joined]


def parse_strict_json(text):
    """Parse exactly one JSON value. Raise ``ValueError`` on invalid JSON, duplicate keys, NaN or Infinity."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a name is repeated")
        return dict(pairs)

    return json.loads(
        text or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
    )


def json_object(text, default=None):
    with suppress(ValueError):
        if isinstance(value := parse_strict_json(text), dict):
            return value
    return default


def is_successful_reply(reply, error_field):
    return json_object(reply, {error_field: "unreadable"}).get(error_field) is None


def match_key(text):
    return " ".join(
        filter(None, regex.split(r"\p{White_Space}+", (text or "").lower()))
    )


def words(*texts):
    return {
        word.lower() for text in texts for word in regex.findall(r"\p{L}+", text or "")
    }


def within_edit_distance(left, right, max_edits):
    if left == right:
        return True
    if max_edits == 0:
        return False
    if left[:1] == right[:1]:
        return within_edit_distance(left[1:], right[1:], max_edits)
    return any(
        within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    )


def groups_by_all_pairs(nodes, is_linked):
    """Map each node to the set of nodes in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in itertools.combinations(components, 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
