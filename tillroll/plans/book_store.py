"""Bootstrap the settings, accounts and assignments tables, and merge the ledger's change feeds into them."""

import itertools
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import identifier, literal
from tillroll.operators.books import Books
from tillroll.operators.frames import project, summarize
from tillroll.operators.merge import (
    BOOK_TABLES,
    KeyedTable,
    apply_changes,
    filter_rejected_changes,
    upsert,
)
from tillroll.parallel import run_concurrently
from tillroll.sources.storage import Storage
from tillroll.sources.stored import StoredTable


class BookStore:
    """The three book tables under one folder. With a ``namespace`` they can also be queried by name in SQL."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        self.spark = spark
        self.storage = Storage(spark, folder)
        self.folder = self.storage.qualified(folder)
        self.landing_folder = f"{self.folder}/landing"
        self.namespace = namespace

    def table(self, table_spec: KeyedTable) -> StoredTable:
        """Return the stored table for ``table_spec``, which is empty until the first merge."""
        return StoredTable(
            self.spark, f"{self.folder}/{table_spec.name}", table_spec.schema
        )

    def rejected(self, table_spec: KeyedTable) -> StoredTable:
        """Return the table of rejected changes for ``table_spec``, each with its ``reason``."""
        schema = f"change_id BIGINT, {table_spec.schema}, reason STRING"
        return StoredTable(
            self.spark, f"{self.folder}/{table_spec.feed}_rejected", schema
        )

    def read(self) -> Books:
        """Read the current version of all three tables."""
        return Books(*(self.table(table_spec).read() for table_spec in BOOK_TABLES))

    def bootstrap(self, seeds: Books) -> list[str]:
        """Create any missing folders and tables, upsert the seed rows, and return the names of the changed tables.

        Raises:
            ValueError: If a seed has a null in a required column or conflicting rows for one key. No table is
                modified in that case.
        """
        self._create()
        table_seeds = list(zip(BOOK_TABLES, seeds))
        has_changes = run_concurrently(
            self.spark,
            *(partial(self._check_seed, *table_seed) for table_seed in table_seeds),
        )
        seeds_to_merge = list(itertools.compress(table_seeds, has_changes))
        run_concurrently(
            self.spark,
            *(partial(self._merge_seed, *table_seed) for table_seed in seeds_to_merge),
        )
        return [table_spec.name for table_spec, _ in seeds_to_merge]

    def merge_feed(
        self,
        table_spec: KeyedTable,
        changes: DataFrame,
        initial_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge a change feed into its table and return the result. A table not yet written starts from ``initial_df``.

        The merge is idempotent: replaying a feed modifies neither the table nor its rejected changes.
        """
        table = self.table(table_spec)
        rejected_table = self.rejected(table_spec)
        current_df = (
            table.read() if initial_df is None or table.version() else initial_df
        )
        newly_rejected = filter_rejected_changes(changes, table_spec).join(
            rejected_table.read(), "change_id", "left_anti"
        )
        merged_df, _ = run_concurrently(
            self.spark,
            lambda: self._publish(
                table_spec, apply_changes(current_df, changes, table_spec)
            ),
            lambda: rejected_table.append(newly_rejected),
        )
        return merged_df

    def merge_feeds(self, changes: Books, initial_books: Books | None = None) -> Books:
        """Run ``merge_feed`` concurrently for all three tables."""
        feeds = zip(BOOK_TABLES, changes, initial_books or [None] * len(changes))
        return Books(
            *run_concurrently(
                self.spark, *(partial(self.merge_feed, *feed) for feed in feeds)
            )
        )

    def _create(self) -> None:
        self.storage.make_folder(self.landing_folder)
        for table_spec in BOOK_TABLES:
            self._register(table_spec)

    def _register(self, table_spec: KeyedTable) -> None:
        """Register a table's current version in the catalog, creating the schema and table if they do not exist."""
        if self.namespace is None:
            return
        table = self.table(table_spec)
        schema = identifier(self.namespace)
        folder = next(
            (write.path for write in table.current_writes()), f"{table.path}/empty"
        )
        self.storage.make_folder(folder)
        name = f"{schema}.{table_spec.name}"
        location = f"LOCATION {literal(folder)}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(self.folder)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table_spec.schema}) USING parquet {location}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET {location}")

    def _check_seed(self, table_spec: KeyedTable, seed: DataFrame) -> bool:
        """Validate a seed and return whether it contains new or changed rows. Raises ValueError if it is invalid."""
        row_expr = f"struct({', '.join(table_spec.columns)})"
        keys = list(table_spec.keys)
        key_stats = summarize(
            seed,
            keys,
            lowest=f"min({row_expr})",
            highest=f"max({row_expr})",
            gap=f"min({table_spec.rejection})",
        )
        validation = summarize(
            key_stats.join(
                project(self.table(table_spec).read(), *keys, stored=row_expr),
                keys,
                "left",
            ),
            [],
            fault="min(nvl(gap, IF(lowest <> highest, 'conflicting_rows', NULL)))",
            new_rows="count_if(lowest IS DISTINCT FROM stored)",
        ).first()
        if validation.fault:
            raise ValueError(
                f"the seed of {table_spec.name} is refused: {validation.fault}"
            )
        return validation.new_rows > 0

    def _merge_seed(self, table_spec: KeyedTable, seed: DataFrame) -> None:
        self._publish(
            table_spec,
            upsert(self.table(table_spec).read(), seed.distinct(), table_spec),
        )

    def _publish(self, table_spec: KeyedTable, df: DataFrame) -> DataFrame:
        stored_df = self.table(table_spec).replace(df)
        self._register(table_spec)
        return stored_df
