"""Reprocess stored files whose results failed or were produced by an older reader version.

Reread outcomes and their new results are written to a write-ahead log before any stage table changes. The current
update's log is then applied, so an update interrupted between the two table writes can be recovered by rerunning it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tillroll.functions.sql import NULL_STRING, first_matching_label, literal
from tillroll.operators.documents import parse_documents
from tillroll.operators.extraction import extract_receipts
from tillroll.operators.frames import (
    KeySet,
    compute_once,
    extend,
    last_per_key,
    lookup,
    parse_variant,
    project,
    summarize,
)
from tillroll.operators.ingest import LINEAGE
from tillroll.operators.readers import Reader, needs_keys_only, prefilter_replies
from tillroll.operators.results import is_successful, meets_min_version, get_version
from tillroll.plans.stages import (
    FILE_KEY,
    StageTables,
    build_extracted_rows,
    build_parsed_rows,
)
from tillroll.sources.scratch import materialize

RETRY, UPGRADE = "retry", "upgrade"

_ATTEMPT_ORDER = "struct(replied_at, reread_id)"
# Maps each of an attempt's two results to its (column, error field).
_RESULT_FIELDS = {
    "parse": ("parsed_document", "error_status"),
    "extraction": ("extracted_receipt", "error_message"),
}


class Rereader(Protocol):
    """A source of new results for stored files. Set ``keys_only = True`` if it only needs their ``receipt_id``."""

    def attempts(self, files: DataFrame) -> DataFrame:
        """Return zero or more attempts for the given bronze rows (one input row per receipt).

        Each attempt has ``receipt_id``, ``reread_id``, ``replied_at``, ``parsed_document`` and ``extracted_receipt``.
        """


@dataclass(frozen=True)
class StoredRereader:
    """A rereader backed by stored replies from hosted models."""

    replies: DataFrame
    keys_only = True

    def attempts(self, files: DataFrame) -> DataFrame:
        return prefilter_replies(self.replies, files, "receipt_id").dropDuplicates(
            ["reread_id"]
        )


@dataclass(frozen=True)
class PipelineRereader:
    """A rereader that makes one new attempt by running the given parsers and extractors on the stored bytes."""

    parsers: Sequence[Reader]
    extractors: Sequence[Reader]

    def attempts(self, files: DataFrame) -> DataFrame:
        parsed = materialize(parse_documents(files, self.parsers), "reparsed")
        extracted = extract_receipts(parsed, self.extractors).select(
            "source_path", "extracted_receipt"
        )
        return extend(
            parsed.join(extracted, "source_path"),
            reread_id="0L",
            replied_at="current_timestamp()",
        )


@dataclass(frozen=True)
class RereadPolicy:
    """Rules for which files to reread and which results to replace. Build with ``build_retry_policy`` or ``upgrade``.

    The SQL predicates reference a file's stored ``parse`` and ``extraction`` structs, each with ``settled`` and
    ``version``; ``usable`` references the same structs on an attempt. A file uses its receipt's first usable attempt.
    """

    purpose: str
    rereader: Rereader
    due: str
    usable: str = "true"
    replaces_parse: str = "true"
    replaces_extraction: str = "true"


def build_retry_policy(rereader: Rereader) -> RereadPolicy:
    """Build a policy that retries files with a missing or failed result. Successful results are preserved."""
    failure_predicates = {
        "replaces_parse": "NOT parse.settled",
        "replaces_extraction": "NOT extraction.settled",
    }
    return RereadPolicy(
        RETRY,
        rereader,
        due=" OR ".join(failure_predicates.values()),
        **failure_predicates,
    )


def upgrade(
    rereader: Rereader, parse_version: str = "2.0", extraction_version: str = "2.1"
) -> RereadPolicy:
    """Build a policy that replaces both of a file's results if either reports a version below the required one."""
    min_versions = {
        "parse.version": parse_version,
        "extraction.version": extraction_version,
    }
    is_current = " AND ".join(meets_min_version(*pair) for pair in min_versions.items())
    return RereadPolicy(UPGRADE, rereader, due=f"NOT ({is_current})", usable=is_current)


def reread_files(tables: StageTables, policy: RereadPolicy) -> None:
    """Reread the files that are due, once per receipt, then log each outcome and store the replacements."""
    state_expr = "struct(settled, version, revision)"
    parse_states = project(tables.read("parsed"), *LINEAGE, parse=state_expr)
    files = parse_states.join(
        project(tables.read("extracted"), "source_path", extraction=state_expr),
        "source_path",
    )
    due_files = materialize(
        _with_previous_status(files.where(policy.due), tables), "due-for-reread"
    )
    receipts = summarize(due_files, ["receipt_id"], source_path="min(source_path)")
    reread_keys = KeySet.of(receipts.select("source_path"))
    if not reread_keys.count:
        return
    reread_input = (
        receipts
        if needs_keys_only(policy.rereader)
        else reread_keys.select(tables.read("files"))
    )
    attempts = policy.rereader.attempts(reread_input)
    entries = project(
        lookup(
            due_files, _select_first_usable_attempt(attempts, policy), ["receipt_id"]
        ),
        *LINEAGE,
        "reread_id",
        "old_status",
        purpose=literal(policy.purpose),
        update_number=f"{tables.next_update_number():d}",
        entry_number=f"{tables.reread_log.version() + 1:d}",
        attempts="int(nvl(attempts, 0))",
        replaced="reread_id IS NOT NULL",
        old_version="extraction.version",
        parsed_document=f"IF({policy.replaces_parse}, parsed_document, NULL)",
        extracted_receipt=f"IF({policy.replaces_extraction}, extracted_receipt, NULL)",
    )
    if tables.reread_log.version():
        logged_failures = tables.reread_log.read().where("NOT replaced")
        entries = entries.join(
            logged_failures,
            ["source_path", "purpose", "attempts", "replaced"],
            "left_anti",
        )
    entries = materialize(entries, "rereads")
    if not entries.isEmpty():
        tables.reread_log.append(entries)
        apply_logged_rereads(tables, due_files)


def apply_logged_rereads(
    tables: StageTables, due_files: DataFrame | None = None
) -> None:
    """Apply any pending replacements from the latest log entry, if it belongs to the current update.

    ``due_files`` holds the entry's files with their stored ``parse`` and ``extraction``, to avoid rescanning both tables.
    """
    if not (latest_entry := tables.reread_log.version()):
        return
    entries = tables.reread_log.read().where(
        f"entry_number = {latest_entry} AND update_number = {tables.next_update_number()}"
    )
    replacements = {
        "parsed": build_parsed_rows(
            extend(entries.where("parsed_document IS NOT NULL"), origin="purpose")
        ),
        "extracted": build_extracted_rows(
            extend(entries.where("extracted_receipt IS NOT NULL"), extractor="purpose")
        ),
    }
    affected_keys = KeySet.of(entries.where("replaced").select(*FILE_KEY))
    revision_columns = {"parsed": "parse.revision", "extracted": "extraction.revision"}
    for stage, rows in replacements.items() if affected_keys.count else ():
        stored_rows = (
            tables.stored[stage].read(affected_keys.narrow)
            if due_files is None
            else due_files.select(*FILE_KEY, revision_columns[stage])
        )
        pending_rows = rows.join(stored_rows, [*FILE_KEY, "revision"], "left_anti")
        if not pending_rows.isEmpty():
            tables.stored[stage].patch(pending_rows, FILE_KEY)


def get_latest_rereads(tables: StageTables, purpose: str) -> DataFrame:
    """Return each file's latest reread outcome for the given purpose, without the result payloads."""
    entries = tables.reread_log.read().where(f"purpose = {literal(purpose)}")
    outcomes = entries.select(
        "source_path",
        "entry_number",
        "attempts",
        "replaced",
        "old_version",
        "old_status",
    )
    return last_per_key(outcomes, FILE_KEY, ["entry_number"]).drop("entry_number")


def build_upgrade_report(tables: StageTables) -> DataFrame:
    """Report each file as ``replaced``, ``still_outdated`` or ``kept``, with its old and new version and status."""
    count_expr = (
        "array_size(try_variant_get(parsed_document, '$.elements', 'ARRAY<VARIANT>'))"
    )
    element_counts = project(
        tables.read("parsed").where(f"origin = '{UPGRADE}'"),
        "source_path",
        element_count=count_expr,
    )
    files = tables.outcomes().join(
        project(tables.read("extracted"), "source_path", new_version="version"),
        FILE_KEY,
    )
    return project(
        files.join(get_latest_rereads(tables, UPGRADE), FILE_KEY, "left").join(
            element_counts, FILE_KEY, "left"
        ),
        "source_path",
        "receipt_id",
        f"{first_matching_label({'replaced': 'replaced', 'still_outdated': 'NOT replaced'}, otherwise='kept')} AS outcome",
        "IF(replaced, old_version, new_version) AS old_version",
        "new_version",
        "IF(replaced, old_status, validation_status) AS old_status",
        "validation_status",
        "element_count",
        *("merchant", "total", "book_id", "categorization_account", "proposal_status"),
    )


def _with_previous_status(files: DataFrame, tables: StageTables) -> DataFrame:
    """Add the validation status from the previous update, or null for files that are new in this update."""
    if not tables.stored["receipts"].version():
        return extend(files, old_status=NULL_STRING)
    return files.join(
        project(tables.read("receipts"), "source_path", old_status="validation_status"),
        FILE_KEY,
        "left",
    )


def _select_first_usable_attempt(
    attempts: DataFrame, policy: RereadPolicy
) -> DataFrame:
    """Return the ID and results of each receipt's first usable attempt, if any, and the ``attempts`` count up to it."""
    evaluated = attempts.select(
        "receipt_id", "reread_id", "replied_at", "parsed_document", "extracted_receipt"
    )
    for name, (json_column, error_field) in _RESULT_FIELDS.items():
        state_expr = f"named_struct('settled', {is_successful(name, error_field)}, 'version', {get_version(name)})"
        evaluated = extend(
            compute_once(evaluated, name, parse_variant(json_column)),
            **{name: state_expr},
        )
    is_usable = f"(parse.settled AND extraction.settled AND {policy.usable}) IS TRUE"
    evaluated = materialize(extend(evaluated, usable=is_usable), "attempts")

    first_usable = summarize(
        evaluated.where("usable"), ["receipt_id"], first_usable=f"min({_ATTEMPT_ORDER})"
    )
    counted_attempts = lookup(evaluated, first_usable, ["receipt_id"]).where(
        f"first_usable IS NULL OR {_ATTEMPT_ORDER} <= first_usable"
    )
    result_aggs = {
        name: f"max(IF(usable, {name}, NULL))"
        for name in ("reread_id", "parsed_document", "extracted_receipt")
    }
    return summarize(
        counted_attempts, ["receipt_id"], attempts="count(*)", **result_aggs
    )
