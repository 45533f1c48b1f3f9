"""Command-line interface to set up a store, refresh it from a landing folder, show reports, or run a single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import find_jobs
from tillroll.jobs.inputs import Inputs
from tillroll.models.backends import ChatCompletionsModel, CommandRecognizer
from tillroll.models.calls import CallPolicy
from tillroll.models.readers import (
    LanguageModelExtractor,
    LanguageModelRecommender,
    OcrParser,
)
from tillroll.operators import reports
from tillroll.operators.books import book_overview
from tillroll.operators.documents import TextLayerParser
from tillroll.operators.extraction import PatternExtractor
from tillroll.operators.recommend import KeywordRecommender
from tillroll.operators.specification import SCANNED_RECEIPT_SPEC
from tillroll.plans.book_store import BookStore
from tillroll.plans.refresh import RefreshConfig, refresh_tables
from tillroll.plans.stages import STAGE_TABLES, StageTables
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.session import build_session
from tillroll.sources.landing import LandingFolder
from tillroll.sources.schemas import INPUT_TABLE_SCHEMAS

REPORTS: dict[str, Callable[[StageTables], DataFrame]] = {
    "layers": lambda tables: reports.count_rows_by_layer(
        [tables.read(stage) for stage in STAGE_TABLES]
    ),
    "files": lambda tables: reports.file_inventory(tables.read("files")),
    "evidence": lambda tables: reports.extraction_evidence(tables.read("extracted")),
    "validation": lambda tables: reports.validation_report(tables.read("receipts")),
    "recommendations": lambda tables: reports.recommendation_report(
        tables.read("proposals")
    ),
    "summary": lambda tables: reports.receipt_summary(tables.outcomes()),
    "rules": lambda tables: tables.rule_report().orderBy("update_number", "rule"),
}


def _build_rules(arguments: argparse.Namespace) -> Rules:
    return Rules(confidence_threshold=arguments.threshold, strict=arguments.strict)


def _bootstrap(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = BookStore(spark, arguments.store, arguments.namespace)
    store.bootstrap(Inputs(spark, arguments.data).books())
    return book_overview(store.read())


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = BookStore(spark, arguments.store, arguments.namespace)
    return book_overview(
        store.merge_feeds(Inputs(spark, arguments.data).book_changes())
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = BookStore(spark, arguments.store)
    rules = _build_rules(arguments)
    parsers = [TextLayerParser()]
    extractors = [PatternExtractor()]
    recommenders = []
    if arguments.ocr:
        parsers.append(
            OcrParser(
                CommandRecognizer(),
                CallPolicy(f"{store.folder}/picture_calls", concurrency=1),
            )
        )
    if arguments.model:
        model = ChatCompletionsModel(
            *arguments.model, key_variable=arguments.key_variable
        )
        extractors.append(
            LanguageModelExtractor(
                model, policy=CallPolicy(f"{store.folder}/extraction_calls")
            )
        )
        recommenders.append(
            LanguageModelRecommender(
                model, CallPolicy(f"{store.folder}/recommendation_calls"), rules
            )
        )
    else:
        keywords_df = spark.read.schema(
            INPUT_TABLE_SCHEMAS["category_keywords"]
        ).parquet(arguments.keywords)
        extractors.append(
            PatternExtractor(
                SCANNED_RECEIPT_SPEC, where="parse_error IS NULL", name="scan-patterns"
            )
        )
        recommenders.append(KeywordRecommender(keywords_df, rules))
    config = RefreshConfig(
        landing=LandingFolder(arguments.landing or store.landing_folder),
        books=store.read(),
        folder=store.folder,
        parsers=parsers,
        extractors=extractors,
        recommenders=recommenders,
        rules=rules,
        fail_on_empty=arguments.fail_on_empty,
        namespace=arguments.namespace,
    )
    return REPORTS["layers"](refresh_tables(spark, config))


def _report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return REPORTS[arguments.name](StageTables(spark, arguments.store))


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = find_jobs()[arguments.job]
    cli_options = {"output_dir": arguments.output, "rules": _build_rules(arguments)}
    job_kwargs = {
        name: value
        for name, value in cli_options.items()
        if value not in (None, DEFAULT_RULES)
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    return job(spark, arguments.data, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    output_opts, store_opts, rule_opts, data_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    output_opts.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder instead",
    )
    store_opts.add_argument(
        "--store", required=True, help="the folder of the book tables and stage tables"
    )
    rule_opts.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_RULES.confidence_threshold,
        help="the pass mark",
    )
    rule_opts.add_argument(
        "--strict", action="store_true", help="drop copies and block doubtful receipts"
    )
    data_opts.add_argument("--data", required=True, help="the folder of input tables")

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        action: Callable | None,
        help_text: str,
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    for book_parser in (
        add_command(
            "bootstrap",
            _bootstrap,
            "create a store and load its books",
            store_opts,
            data_opts,
            output_opts,
        ),
        add_command(
            "sync",
            _sync,
            "merge the ledger's change feeds into a store",
            store_opts,
            data_opts,
            output_opts,
        ),
    ):
        book_parser.add_argument(
            "--namespace",
            help="also keep the book tables in this schema of the SQL catalog",
        )

    refresh = add_command(
        "refresh",
        _refresh,
        "take new files through to proposals",
        store_opts,
        rule_opts,
        output_opts,
    )
    refresh.add_argument(
        "--landing",
        help="where files arrive; by default the store's own landing folder",
    )
    refresh.add_argument(
        "--namespace",
        help="also publish the stage tables in this schema of the SQL catalog",
    )
    refresh.add_argument(
        "--fail-on-empty",
        action="store_true",
        help="fail the update if a file is empty",
    )
    refresh.add_argument(
        "--ocr", action="store_true", help="read pictures with tesseract and ocrmypdf"
    )
    refresh.add_argument(
        "--key-variable",
        help="the executors' environment variable that holds the model's key",
    )
    categorizer = refresh.add_mutually_exclusive_group(required=True)
    categorizer.add_argument(
        "--keywords", metavar="PATH", help="a Parquet table of keyword and category"
    )
    categorizer.add_argument(
        "--model",
        nargs=2,
        metavar=("URL", "NAME"),
        help="a chat completions endpoint and model",
    )

    add_command(
        "report", _report, "show a report on a store", store_opts, output_opts
    ).add_argument("name", choices=REPORTS)

    run = add_command(
        "run",
        _run,
        "run one job on a folder of input tables",
        data_opts,
        rule_opts,
        output_opts,
    )
    run.add_argument(
        "job",
        choices=find_jobs(),
        metavar="JOB",
        help="one of the names that 'jobs' lists",
    )
    run.add_argument("--output", help="where the job keeps its tables between runs")

    add_command("jobs", None, "list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in sorted(find_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result_df = arguments.action(build_session(), arguments)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=False)
