"""Change data capture (CDC) streams from the ledger."""

from pyspark.sql import DataFrame

from tillroll.operators.frames import extend
from tillroll.operators.merge import (
    KeyedTable,
    filter_accepted_changes,
    filter_rejected_changes,
)
from tillroll.sources.stored import StoredTable
from tillroll.streaming.merged import MergedTable
from tillroll.streaming.runner import for_each_batch


def sync_table(
    changes: DataFrame, snapshot: DataFrame, table_spec: KeyedTable, output_dir: str
) -> DataFrame:
    """Apply a change stream to a stored copy of ``snapshot``, quarantine invalid changes, and return the copy.

    Each stored row records its ``change_id``. A change always supersedes a snapshot row, but never a later change.
    """
    spark = changes.sparkSession
    precedence = ["change_id IS NOT NULL", table_spec.changed_at, "change_id"]
    stored_table = StoredTable(
        spark,
        f"{output_dir}/{table_spec.name}",
        f"{table_spec.schema}, change_id BIGINT",
    )
    merged_table = MergedTable.keeping_last(stored_table, table_spec.keys, precedence)
    rejected_table = StoredTable(spark, f"{output_dir}/{table_spec.feed}_rejected")
    if not stored_table.version():
        stored_table.replace(extend(snapshot, change_id="bigint(NULL)"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rejected_table.append(filter_rejected_changes(batch, table_spec), batch_id)
        merged_table.merge(filter_accepted_changes(batch, table_spec), batch_id)

    for_each_batch(changes, stored_table.path, process_batch)
    return stored_table.read().drop("change_id")
