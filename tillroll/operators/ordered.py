"""Skew-resistant running aggregates and lag/lead lookups over ordered groups of any size.

A plain window sorts a whole group in one task. Here rows are range-partitioned evenly by (group, order) into slices.
Each slice is windowed independently, and a group that spans slices carries one partial aggregate into each later slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import extend, lookup, project, summarize
from tillroll.sources.scratch import materialize

AggregateKind = Literal["sum", "max", "min"]

_COMBINE = {
    "sum": "nvl({}, 0) + nvl({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted within each group by the ``order`` columns, ascending."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition rows into slices. Boundaries are sampled, so slices are materialized to keep them stable."""
        partitioned = extend(
            df.repartitionByRange(*keys, *order), _slice="spark_partition_id()"
        )
        return cls(materialize(partitioned, "slices"), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> Self:
        """Filter rows by a SQL condition."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_before(self, name: str, agg: AggregateKind, value: str) -> Self:
        """Add the sum, max or min of ``value`` over the group's preceding rows: 0 (sum) or null if there are none."""
        return self._with_fold(name, agg, value, "ASC")

    def with_after(self, name: str, agg: AggregateKind, value: str) -> Self:
        """Like ``with_before``, but over the group's following rows."""
        return self._with_fold(name, agg, value, "DESC")

    def _with_fold(
        self, name: str, agg: AggregateKind, value: str, direction: str
    ) -> Self:
        group_keys = ", ".join(self.keys)
        group_window = f"PARTITION BY {group_keys} ORDER BY _slice {direction}"
        slice_window = f"PARTITION BY {group_keys}, _slice ORDER BY {', '.join(f'{column} {direction}' for column in self.order)}"
        join_key = f"struct({group_keys}, _slice)"

        partial_aggs = summarize(
            self.sliced, [*self.keys, "_slice"], _summary=f"{agg}({value})"
        )
        running_aggs = project(
            partial_aggs,
            _piece=join_key,
            _carried=f"{agg}(_summary) OVER ({group_window} {_PRECEDING_ROWS_FRAME})",
            _continues=f"row_number() OVER ({group_window}) > 1",
        )
        # Safe to broadcast: at most one group spans each partition boundary, so there are fewer rows than slices.
        carryover = F.broadcast(running_aggs.where("_continues").drop("_continues"))

        local_aggs = extend(
            self.sliced,
            _local=f"{agg}({value}) OVER ({slice_window} {_PRECEDING_ROWS_FRAME})",
        )
        joined = local_aggs.join(carryover, F.expr(f"{join_key} = _piece"), "left")
        combined = extend(joined, **{name: _COMBINE[agg].format("_local", "_carried")})
        return replace(self, sliced=combined.drop("_local", "_carried", "_piece"))


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return each group's lower median as ``name`` and row count as ``group_size``. ``value`` must have no nulls."""
    histogram = OrderedGroups.of(
        summarize(df, [*keys, value], _weight="count(*)"), keys, [value]
    )
    sizes = summarize(histogram.rows, keys, group_size="sum(_weight)")
    ranked = lookup(histogram.with_before("_below", "sum", "_weight").rows, sizes, keys)
    medians = ranked.where(
        "(group_size + 1) DIV 2 BETWEEN _below + 1 AND _below + _weight"
    )
    return project(medians, *keys, "group_size", **{name: value})
