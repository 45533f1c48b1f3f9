"""The six stage tables and their storage format for model results.

Results are stored as variants, so they can be queried by path without reparsing. If a result is not valid JSON, its
raw text is stored alongside it. From the second stage on, each row has a ``revision`` hash that changes with the row
and that the next stage uses for change detection.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import identifier
from tillroll.operators.documents import NO_ORIGIN
from tillroll.operators.frames import extend, project, summarize
from tillroll.operators.ingest import LINEAGE
from tillroll.operators.proposals import IS_READY_PROPOSAL, PROPOSAL_ONLY_COLUMNS
from tillroll.operators.results import parse_variant_column, is_successful, get_version
from tillroll.plans.intake import BRONZE_TABLE, IngestTables
from tillroll.sources.schemas import FILE_LINEAGE_SCHEMA
from tillroll.sources.stored import StoredTable

# Maps each stage to its table name, in pipeline order.
STAGE_TABLES = {
    "files": BRONZE_TABLE,
    "parsed": "silver_parsed_receipts",
    "extracted": "silver_extracted_receipts",
    "receipts": "gold_receipts",
    "recommendations": "silver_account_recommendations",
    "proposals": "gold_transaction_proposals",
}
FILE_KEY = ["source_path"]

_REREAD_LOG_SCHEMA = (
    f"{FILE_LINEAGE_SCHEMA}, purpose STRING, update_number INT, entry_number INT, attempts INT, replaced BOOLEAN, "
    "reread_id BIGINT, old_version STRING, old_status STRING, parsed_document STRING, extracted_receipt STRING"
)


class StageTables:
    """The six stage tables under one folder, keyed by stage name, plus the quarantine and log tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.intake = IngestTables(spark, folder)
        self.stored = {
            stage: StoredTable(spark, f"{folder}/{table_name}")
            for stage, table_name in STAGE_TABLES.items()
        }
        self.stored["files"] = self.intake.bronze
        self.rule_log = StoredTable(spark, f"{folder}/ingest_rule_log")
        self.reread_log = StoredTable(spark, f"{folder}/reread_log", _REREAD_LOG_SCHEMA)

    def read(self, stage: str) -> DataFrame:
        """Read the current snapshot of a stage's table."""
        return self.stored[stage].read()

    def next_update_number(self) -> int:
        """Return the next update number.

        An update is only complete once its rule counts are logged, so a resumed update keeps its number.
        """
        return self.rule_log.version() + 1

    def publish(self, namespace: str) -> None:
        """Register the current snapshot of each table in a catalog schema, creating the schema if needed."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(namespace)}")
        for stage, table_name in STAGE_TABLES.items():
            self.stored[stage].publish(f"{identifier(namespace)}.{table_name}")

    def outcomes(self) -> DataFrame:
        """Left-join receipts to their proposals. Proposal columns are null for blocked receipts."""
        proposals = project(
            self.read("proposals"), "source_path", *PROPOSAL_ONLY_COLUMNS
        )
        return self.read("receipts").join(proposals, "source_path", "left")

    def rule_report(self) -> DataFrame:
        """Return the logged counts per update and ingest rule, with each update's current count of ready files."""
        ready_files = self.read("files").join(
            self.read("proposals").where(IS_READY_PROPOSAL), "source_path", "left_semi"
        )
        ready_counts = summarize(ready_files, ["update_number"], ready_count="count(*)")
        return (
            self.rule_log.read()
            .drop("finished_at")
            .join(ready_counts, "update_number", "left")
            .fillna(0)
        )


def build_parsed_rows(parsed: DataFrame) -> DataFrame:
    """Convert parsed document text and its ``origin`` to the storage schema. ``settled`` marks successful parses."""
    converted = extend(
        parse_variant_column(
            extend(parsed, revision="xxhash64(origin, parsed_document)"),
            "parsed_document",
        ),
        parse_error="try_variant_get(parsed_document, '$.error_status', 'STRING')",
        version=f"IF(origin = '{NO_ORIGIN}', NULL, {get_version('parsed_document')})",
        settled=is_successful("parsed_document", "error_status"),
    )
    return project(
        converted,
        *LINEAGE,
        "origin",
        "parsed_document",
        "parse_error",
        "version",
        "settled",
        "revision",
    )


def build_extracted_rows(extracted: DataFrame) -> DataFrame:
    """Convert extraction text and its ``extractor`` to the storage schema. ``settled`` marks successful extractions."""
    converted = extend(
        parse_variant_column(
            extend(extracted, revision="xxhash64(extractor, extracted_receipt)"),
            "extracted_receipt",
        ),
        version=f"nvl2(extractor, {get_version('extracted_receipt')}, NULL)",
        settled=is_successful("extracted_receipt", "error_message"),
    )
    return project(
        converted,
        *LINEAGE,
        "extractor",
        "extracted_receipt",
        "invalid_text",
        "version",
        "settled",
        "revision",
    )
