"""Helpers for reading input tables and managing job output tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.books import Books
from tillroll.operators.merge import BOOK_TABLES
from tillroll.operators.proposals import (
    build_proposals,
    get_latest_recommendations,
    build_receipt_outcomes,
)
from tillroll.operators.receipts import ITEM_AMOUNT, ITEM_FIELDS, validate_receipts
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.schemas import INPUT_TABLE_SCHEMAS
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.stored import StoredTable
from tillroll.sources.tables import stream_parquet, repartition_small_scan

# Repartition key for each JSON reply table. These rows cost far more to parse than to read.
_REPARTITION_KEYS = {
    "parser_replies": "source_path",
    "extraction_replies": "source_path",
    "recommendation_replies": "reply_id",
}


@dataclass(frozen=True)
class Inputs:
    """Input tables in ``data_dir``, each a ``<name>.parquet`` file or directory, and DataFrames derived from them."""

    spark: SparkSession
    data_dir: str
    rules: Rules = DEFAULT_RULES

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def table(self, name: str) -> DataFrame:
        """Read a table like ``scan``, repartitioning small reply tables to use all cores."""
        df = self.scan(name)
        return (
            repartition_small_scan(df, _REPARTITION_KEYS[name])
            if name in _REPARTITION_KEYS
            else df
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with the same repartitioning as ``table``."""
        df = stream_parquet(self.spark, self.path(name), INPUT_TABLE_SCHEMAS[name])
        return (
            repartition_small_scan(df, _REPARTITION_KEYS[name], self.scan(name))
            if name in _REPARTITION_KEYS
            else df
        )

    def books(self) -> Books:
        """Read the book settings, accounts and assignments tables."""
        return Books(*(self.table(table_spec.name) for table_spec in BOOK_TABLES))

    def book_changes(self) -> Books:
        """Read the change feeds for book settings, accounts and assignments."""
        return Books(*(self.table(table_spec.feed) for table_spec in BOOK_TABLES))

    def receipts(self, *, items: bool = False) -> DataFrame:
        """Parse and validate the extraction replies. Line items contain only their amount unless ``items`` is set."""
        return validate_receipts(
            self.table("extraction_replies"),
            self.rules,
            ITEM_FIELDS if items else ITEM_AMOUNT,
        )

    def recommendations(self, *, rationale: bool = False) -> DataFrame:
        """Return the latest recommendation for each receipt and book."""
        return get_latest_recommendations(
            self.table("recommendation_replies"), rationale=rationale
        )

    def proposals(self, *, items: bool = False, rationale: bool = False) -> DataFrame:
        """Build a proposal for each file that passed validation."""
        latest_recommendations = self.recommendations(rationale=rationale)
        return build_proposals(
            self.receipts(items=items), self.books(), latest_recommendations, self.rules
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of every file, including its proposal if it passed validation."""
        return build_receipt_outcomes(
            self.receipts(), self.books(), self.recommendations(), self.rules
        )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a new path in the shared scratch space."""
    return output_dir or new_scratch_path(spark, "output")


def store(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` in the output folder and return the written data."""
    spark = df.sparkSession
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/{name}"
    ).replace(df)


def read_if_exists(spark: SparkSession, folder: str, name: str) -> list[DataFrame]:
    """Return an earlier job's output table as a single-element list, or an empty list if it does not exist."""
    table = StoredTable(spark, f"{folder}/{name}")
    return [table.read()] if table.version() else []
