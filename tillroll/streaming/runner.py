"""Helpers for running a streaming query until it has processed all available data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.session import overridden


def _start_query(writer: DataStreamWriter, output_path: str) -> StreamingQuery:
    return writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output_path}/_progress"
    )


def _await_and_stop_query(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, output_path: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID. The last batch may be replayed after a restart."""
    _await_and_stop_query(
        _start_query(stream.writeStream.foreachBatch(process_batch), output_path)
    )


def for_each_update(
    aggregate: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], None],
    state_partitions: int,
) -> None:
    """Run an aggregation like ``for_each_batch``, in update mode with ``state_partitions`` state store partitions."""
    with overridden(
        aggregate.sparkSession, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        query = _start_query(
            aggregate.writeStream.outputMode("update").foreachBatch(process_batch),
            output_path,
        )
    _await_and_stop_query(query)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the context. Partitions lost with an executor are recomputed from the source."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
