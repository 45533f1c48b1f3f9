"""Python reference implementation that computes the expected reread results one file at a time."""

import re
from collections import defaultdict
from typing import NamedTuple

from tests import brute_force
from tests.support import index_by_key, read_table, reread_row, sql_rows

ERROR_FIELDS = {"parsed_document": "error_status", "extracted_receipt": "error_message"}
REQUIRED_VERSIONS = {"parsed_document": [2, 0], "extracted_receipt": [2, 1]}


class Reread(NamedTuple):
    old: dict
    new: dict
    attempts: int | None
    old_status: str
    outcome: dict


def failed_results(results):
    return [
        name
        for name, field in ERROR_FIELDS.items()
        if not brute_force.is_successful_reply(results[name], field)
    ]


def get_reply_version(reply):
    metadata = brute_force.json_object(reply, {}).get("metadata")
    return metadata.get("version") if isinstance(metadata, dict) else None


def check_min_versions(results):
    """Return whether each result meets its minimum version, with None for a missing or unparseable version."""
    matches = {
        name: re.fullmatch(r"([0-9]+)\.([0-9]+)", str(get_reply_version(results[name])))
        for name in REQUIRED_VERSIONS
    }
    return [
        match and list(map(int, match.groups())) >= REQUIRED_VERSIONS[name]
        for name, match in matches.items()
    ]


def apply_rereads(data_dir, columns, get_fields_to_replace, is_usable):
    """Return a Reread per accepted file, replacing the selected result fields from its first usable attempt."""
    stored = {
        "parsed_document": index_by_key(
            read_table(data_dir, "parser_replies"), "source_path", "parsed_document"
        ),
        "extracted_receipt": index_by_key(
            read_table(data_dir, "extraction_replies"),
            "source_path",
            "extracted_receipt",
        ),
    }
    attempts = defaultdict(dict)
    text_pdfs = index_by_key(brute_force.text_pdf_extractions(data_dir), "source_path")
    for row in read_table(data_dir, "reread_replies"):
        attempts[row["receipt_id"]][row["replied_at"], row["reread_id"]] = row
    original_rows = brute_force.all_extractions(data_dir)
    updated_rows = []
    rereads_by_path = {}
    for row in original_rows:
        path, attempt_count = row["source_path"], None
        new = old = (
            reread_row(0, "")
            if path in text_pdfs
            else {name: stored[name].get(path) for name in stored}
        )
        if fields := get_fields_to_replace(old):
            attempt_count = 0
            for attempt_count, (_, attempt) in enumerate(
                sorted(attempts[row["receipt_id"]].items()), start=1
            ):
                if not failed_results(attempt) and is_usable(attempt):
                    new, row = (
                        results | {name: attempt[name] for name in fields}
                        for results in (old, row)
                    )
                    break
        rereads_by_path[path] = (old, new, attempt_count)
        updated_rows.append(row)
    old_statuses = index_by_key(
        sql_rows(data_dir, "validate_receipts", extraction_replies=original_rows),
        "source_path",
    )
    return [
        Reread(
            *rereads_by_path[outcome["source_path"]],
            old_statuses[outcome["source_path"]]["validation_status"],
            outcome,
        )
        for outcome in brute_force.outcomes(
            data_dir, columns, extraction_replies=updated_rows
        )
    ]
