"""Incrementally refresh the six stage tables, from landed files to ledger proposals.

Each stage detects changes by comparing a few narrow columns of its table with the upstream table, processes only the
affected files, and writes them as a patch. A successful parse or extraction is marked ``settled`` and never recomputed;
a missing or failed one is retried on every update. An update with no new data leaves the stage tables unchanged, and
an interrupted update can be completed by rerunning it.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import literal
from tillroll.operators.books import HAS_CONTEXT, Books
from tillroll.operators.documents import NO_ORIGIN, TextLayerParser, run_parsers
from tillroll.operators.extraction import PatternExtractor, extract_receipts
from tillroll.operators.frames import KeySet, extend, project
from tillroll.operators.ingest import build_rule_log_entries
from tillroll.operators.proposals import (
    PROPOSAL_COLUMNS,
    REPLY_KEY,
    propose_from_recommendations,
)
from tillroll.operators.readers import Reader, needs_keys_only
from tillroll.operators.receipts import (
    RECEIPT_COLUMNS,
    deduplicate_receipts,
    validate_receipts,
)
from tillroll.operators.recommend import (
    recommend_accounts,
    compute_recommendation_fingerprints,
)
from tillroll.operators.results import parse_variant_column, is_successful
from tillroll.plans.rereads import RereadPolicy, apply_logged_rereads, reread_files
from tillroll.plans.stages import (
    FILE_KEY,
    STAGE_TABLES,
    StageTables,
    build_extracted_rows,
    build_parsed_rows,
)
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.landing import LandingSource
from tillroll.sources.scratch import COMPRESSION_OPTIONS, materialize
from tillroll.sources.stored import WRITE_ID_COLUMN
from tillroll.sources.tables import repartition_small_scan

# Reads a stage's table, either in full or filtered to the files being processed.
TableReader = Callable[[str], DataFrame]
_WANTED = "wanted"
_PREVIOUS_STAGE = {
    stage: previous for previous, stage in itertools.pairwise(STAGE_TABLES)
}


@dataclass(frozen=True)
class RefreshConfig:
    """Configuration for one update of the stage tables.

    Attributes:
        landing: The source of incoming files.
        books: The settings, accounts and assignments (read-only).
        folder: The root folder for the stage tables, the quarantine and the logs.
        recommenders: Tried in order on each ready receipt with a complete context.
        parsers: Tried in order on each file without a successful parse.
        extractors: Tried in order on each document without a successful extraction.
        rereads: Policies for reprocessing stored files, applied after the extractors have run.
        rules: The acceptance and readiness rules.
        fail_on_empty: Whether an empty file fails the update instead of being quarantined.
        namespace: The catalog schema to which the six tables are published at the end of the update.
    """

    landing: LandingSource
    books: Books
    folder: str
    recommenders: Sequence[Reader]
    parsers: Sequence[Reader] = (TextLayerParser(),)
    extractors: Sequence[Reader] = (PatternExtractor(),)
    rereads: Sequence[RereadPolicy] = ()
    rules: Rules = DEFAULT_RULES
    fail_on_empty: bool = False
    namespace: str | None = None


def refresh_tables(
    spark: SparkSession, config: RefreshConfig, last_stage: str = "proposals"
) -> StageTables:
    """Refresh the stage tables up to and including ``last_stage``, without posting to the ledger or modifying books."""
    if last_stage not in STAGE_TABLES:
        raise ValueError(
            f"last_stage must be one of {list(STAGE_TABLES)}, not {last_stage!r}"
        )
    tables = StageTables(spark, config.folder)
    for stage, run_stage in zip(
        STAGE_TABLES,
        (_ingest, _parse, _extract, _validate, _recommend, _propose),
        strict=True,
    ):
        run_stage(tables, config)
        if stage == last_stage:
            break
    if last_stage == "proposals":
        _log_completed_update(tables, config)
    return tables


def _read_stage_input(tables: StageTables, stage: str) -> DataFrame:
    """Read a stage's upstream table, with ``WRITE_ID_COLUMN`` identifying the write that contains each row."""
    return tables.stored[_PREVIOUS_STAGE[stage]].read(numbered=True)


def _refresh_stage(
    tables: StageTables,
    stage: str,
    build_rows: Callable[[TableReader], DataFrame],
    expected_df: DataFrame,
    stale_condition: str,
    update_condition: str | None = None,
    copy_input: bool = True,
    kept: Sequence[str] = (),
) -> None:
    """Incrementally refresh a stage's table so that it has one row for each file in ``expected_df``.

    ``build_rows`` computes rows for new files and for files matching ``stale_condition``, a SQL predicate over the
    existing row (aliased ``stored``) and the expected row (aliased ``wanted``).
    If ``update_condition`` is set, a row is replaced only if the new row has a different revision and satisfies it.
    ``copy_input`` materializes those files' input rows first, which helps if ``build_rows`` reads them repeatedly.
    ``kept`` lists columns of ``expected_df`` that ``build_rows`` can read from ``_WANTED`` instead of recomputing.
    ``expected_df`` carries its input's ``WRITE_ID_COLUMN``, so reads can skip writes before the earliest changed row.
    """
    table = tables.stored[stage]
    if not table.version():
        all_files = expected_df.select(*FILE_KEY, *kept)
        table.replace(
            build_rows(
                lambda source: all_files if source == _WANTED else tables.read(source)
            )
        )
        return
    joined_df = expected_df.alias("wanted").join(
        table.read().alias("stored"), FILE_KEY, "full"
    )
    diff_df = joined_df.where(
        f"wanted.source_path IS NULL OR stored.source_path IS NULL OR {stale_condition}"
    )
    change_exprs = {"gone": "wanted.source_path IS NULL", "old": "stored.revision"} | {
        name: f"wanted.{name}" for name in kept
    }
    changes = materialize(
        project(diff_df, *FILE_KEY, WRITE_ID_COLUMN, **change_exprs),
        "due",
        **COMPRESSION_OPTIONS,
    )
    agg_exprs = {
        "first_write": f"nvl(min({WRITE_ID_COLUMN}), 0)",
        "new_or_gone": "count_if(old IS NULL OR gone)",
    }
    changed_keys, change_stats = KeySet.with_totals(changes, FILE_KEY, **agg_exprs)
    if not changed_keys.count:
        return

    deletes = changes.where("gone")
    upsert_keys = KeySet(
        changes.where("NOT gone").select(*FILE_KEY),
        changed_keys.count,
        changed_keys.is_small,
    )

    def read_changed_rows(source: str) -> DataFrame:
        if source == _WANTED:
            return changes.where("NOT gone").select(*FILE_KEY, *kept)
        min_write_id = (
            change_stats.first_write if source == _PREVIOUS_STAGE[stage] else 0
        )
        input_df = tables.stored[source].read(upsert_keys.select, since=min_write_id)
        return (
            materialize(input_df, source, **COMPRESSION_OPTIONS)
            if copy_input
            else input_df
        )

    upserts = build_rows(read_changed_rows)
    if update_condition:
        comparison_df = upserts.join(changes.drop(*kept), FILE_KEY)
        upserts = comparison_df.where(
            f"old IS NULL OR revision <> old AND {update_condition}"
        ).select(*upserts.columns)
        # With no inserts or deletes, the rows must be computed to determine whether a write is needed.
        if not change_stats.new_or_gone:
            upserts = materialize(upserts, "changed", **COMPRESSION_OPTIONS)
            if upserts.isEmpty():
                return
    table.patch(upserts, FILE_KEY, cleared=deletes)


def _ingest(tables: StageTables, config: RefreshConfig) -> None:
    update_number = tables.next_update_number()
    tables.intake.ingest_incremental(
        config.landing, update_number, config.rules, fail_on_empty=config.fail_on_empty
    )


def _parse(tables: StageTables, config: RefreshConfig) -> None:
    """Parse new files and retry unparsed ones. Retries skip deterministic parsers to avoid rereading file content."""
    update_number = tables.next_update_number()

    def build_rows(read: TableReader) -> DataFrame:
        new_files, retry_files = (
            read("files").where(f"update_number {op} {update_number}") for op in "=<"
        )
        paths = read(_WANTED)
        parsed = run_parsers(
            repartition_small_scan(new_files, "source_path", scan=tables.read("files")),
            config.parsers,
            paths,
        )
        retry_parsers = [
            parser
            for parser in config.parsers
            if not getattr(parser, "repeatable", False)
        ]
        return build_parsed_rows(
            parsed.union(run_parsers(retry_files, retry_parsers, paths))
            if update_number > 1
            else parsed
        )

    has_parser_result = f"origin <> '{NO_ORIGIN}'"
    _refresh_stage(
        tables,
        "parsed",
        build_rows,
        _read_stage_input(tables, "parsed"),
        "NOT stored.settled",
        has_parser_result,
        copy_input=False,
    )


def _extract(tables: StageTables, config: RefreshConfig) -> None:
    def build_rows(read: TableReader) -> DataFrame:
        documents = repartition_small_scan(
            read("parsed"), "source_path", scan=tables.read("files")
        )
        return build_extracted_rows(extract_receipts(documents, config.extractors))

    _refresh_stage(
        tables,
        "extracted",
        build_rows,
        _read_stage_input(tables, "extracted"),
        "NOT stored.settled",
        "extractor IS NOT NULL",
    )
    apply_logged_rereads(tables)
    for policy in config.rereads:
        reread_files(tables, policy)


def _validate(tables: StageTables, config: RefreshConfig) -> None:
    revision_expr = f"xxhash64(revision, {literal(repr(config.rules))})"

    def build_rows(read: TableReader) -> DataFrame:
        receipts = validate_receipts(read("extracted"), config.rules)
        return project(receipts, *RECEIPT_COLUMNS, "extractor", revision=revision_expr)

    files = project(
        _read_stage_input(tables, "receipts"),
        "source_path",
        "receipt_id",
        WRITE_ID_COLUMN,
        revision=revision_expr,
    )
    expected_df = deduplicate_receipts(files) if config.rules.strict else files
    _refresh_stage(
        tables,
        "receipts",
        build_rows,
        expected_df,
        "stored.revision <> wanted.revision",
        copy_input=False,
    )


def _recommend(tables: StageTables, config: RefreshConfig) -> None:
    def build_rows(read: TableReader) -> DataFrame:
        recommend_args = (read("receipts"), config.books, config.recommenders)
        table = tables.stored["recommendations"]
        files = read(_WANTED)
        # The initial load does not materialize its file list, so it is cheaper to take the keys from the receipts.
        recommendations = recommend_accounts(
            *recommend_args,
            beside=files,
            for_table=table,
            keys=files if table.version() else None,
        )
        versioned_df = extend(
            recommendations,
            revision="xxhash64(basis, recommender, account_recommendation)",
        )
        settled_expr = f"NOT ({HAS_CONTEXT}) OR {is_successful('account_recommendation', 'error_message')}"
        return extend(
            parse_variant_column(versioned_df, "account_recommendation"),
            settled=settled_expr,
        )

    # A recommender without a ``stamp`` cannot signal that its output has changed, so unsettled rows are retried.
    should_retry = not all(
        hasattr(recommender, "stamp") for recommender in config.recommenders
    )
    expected_df = compute_recommendation_fingerprints(
        _read_stage_input(tables, "recommendations"),
        config.books,
        config.recommenders,
        WRITE_ID_COLUMN,
    )
    stale_condition = (
        f"stored.basis <> wanted.basis OR {should_retry} AND NOT stored.settled"
    )
    update_condition = "true" if should_retry else None
    copy_input = not all(map(needs_keys_only, config.recommenders))
    _refresh_stage(
        tables,
        "recommendations",
        build_rows,
        expected_df,
        stale_condition,
        update_condition,
        copy_input,
        kept=[*REPLY_KEY, "basis"],
    )


def _propose(tables: StageTables, config: RefreshConfig) -> None:
    def build_rows(read: TableReader) -> DataFrame:
        inputs = (read("receipts").drop("revision"), read("recommendations"))
        proposals = propose_from_recommendations(
            *inputs, config.books.accounts, config.rules, "revision"
        )
        return project(proposals, *PROPOSAL_COLUMNS, "revision")

    expected_df = _read_stage_input(tables, "proposals")
    _refresh_stage(
        tables,
        "proposals",
        build_rows,
        expected_df,
        "stored.revision <> wanted.revision",
        copy_input=False,
    )


def _log_completed_update(tables: StageTables, config: RefreshConfig) -> None:
    if config.namespace:
        tables.publish(config.namespace)
    update_number = tables.next_update_number()
    entries = build_rule_log_entries(
        tables.intake.seen().where(f"update_number = {update_number}"), config.rules
    )
    tables.rule_log.append(
        project(
            entries,
            f"{update_number} AS update_number",
            "*",
            finished_at="current_timestamp()",
        )
    )
