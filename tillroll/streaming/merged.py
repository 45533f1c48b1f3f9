"""Keyed upserts of streaming micro-batches into a stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tillroll.operators.frames import KeySet, last_per_key
from tillroll.sources.stored import StoredTable
from tillroll.streaming.runner import cached


@dataclass(frozen=True)
class MergedTable:
    """A table that merges incoming and stored rows using ``combine``, an order-independent reduction.

    ``keys`` must be non-null, and only rows with equal keys may affect each other. Rows are combined on write, so the
    table can be read directly with ``StoredTable.read``.
    """

    stored: StoredTable
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def keeping_last(
        cls, stored: StoredTable, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Create a table that deduplicates by ``keys``, keeping the last row when sorted by ``order_by``."""
        return cls(stored, keys, lambda df: last_per_key(df, keys, order_by))

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a micro-batch, skipping it if ``batch_id`` is already committed."""
        if self.stored.has_batch(batch_id):
            return
        with cached(self.combine(batch)) as updates:
            self.stored.patch(self.merged_with(updates), self.keys, batch_id)

    def merged_with(self, updates: DataFrame) -> DataFrame:
        """Return ``updates`` merged with the stored rows for the same keys. Other keys are filtered out at the scan."""
        if not self.stored.version():
            return updates
        affected_keys = KeySet.of(updates.select(*self.keys))
        return self.combine(self.stored.read(affected_keys.select).unionByName(updates))
