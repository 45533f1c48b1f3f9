"""Parallel calls to a slow, paid and unreliable backend, with retries and request deduplication."""

import itertools
import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillroll.functions.sql import NULL_STRING, literal
from tillroll.models.backends import BackendUnavailable
from tillroll.operators.frames import (
    KeySet,
    extend,
    last_per_key,
    lookup,
    project,
    summarize,
)
from tillroll.sources.scratch import materialize, new_scratch_path
from tillroll.sources.stored import StoredTable

ConnectionFactory = Callable[[], Callable[[Any], str]]

_TRANSIENT_ERRORS = ConnectionError | TimeoutError
_OUTCOME_SCHEMA = "STRUCT<reply: STRING, error: STRING, settled: BOOLEAN>"
_LOG_SCHEMA = f"request_key STRING, version STRING, request STRING, called_at TIMESTAMP, call {_OUTCOME_SCHEMA}"


@dataclass(frozen=True)
class CallPolicy:
    """Logging, concurrency and retry settings for backend calls.

    Attributes:
        log: Directory that stores every outcome, keyed by request hash. Identical requests are always deduplicated
            within a run; with a log, they are also deduplicated across runs.
        retry_failed: Whether to resend requests that were rejected or got an invalid reply. Requests that failed due
            to an outage or an unavailable backend stay pending and are always resent.
        requests_per_write: Approximate number of outcomes per log write, which bounds the work lost on interruption.
        tasks: Number of tasks making calls in parallel; defaults to one per core. Lower it to respect a rate limit.
        concurrency: Number of in-flight calls per task.
        attempts: Maximum attempts for a call that raises ``ConnectionError`` or ``TimeoutError``.
        backoff_seconds: Delay after the first failed attempt; doubles after each subsequent failure.
    """

    log: str | None = None
    retry_failed: bool = False
    requests_per_write: int = 1_000_000
    tasks: int | None = None
    concurrency: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0


def _call_with_retries(
    call: Callable[[Any], str], request: Any, policy: CallPolicy
) -> dict[str, Any]:
    for attempt in itertools.count(1):
        try:
            return {
                "reply": call(request).encode("utf-8", "replace").decode(),
                "settled": True,
            }
        except Exception as error:
            if attempt >= policy.attempts or not isinstance(error, _TRANSIENT_ERRORS):
                return {
                    "error": ascii(error),
                    "settled": not isinstance(
                        error, _TRANSIENT_ERRORS | BackendUnavailable
                    ),
                }
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))


def _call_column(
    request: str, connect: ConnectionFactory, policy: CallPolicy
) -> Column:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call = connect()
        with ThreadPoolExecutor(policy.concurrency) as pool:
            for batch in batches:
                futures = [
                    (
                        None
                        if value is None
                        else pool.submit(_call_with_retries, call, value, policy)
                    )
                    for value in batch.to_pylist()
                ]
                outcomes = [future and future.result() for future in futures]
                yield pa.array(
                    outcomes,
                    pa.struct(
                        {
                            "reply": pa.string(),
                            "error": pa.string(),
                            "settled": pa.bool_(),
                        }
                    ),
                )

    # Catalyst may evaluate a deterministic UDF more than once, which would duplicate paid calls.
    return F.arrow_udf(process_batches, _OUTCOME_SCHEMA).asNondeterministic()(
        F.expr(request)
    )


def _call_and_log(
    requests: DataFrame,
    log: StoredTable,
    connect: ConnectionFactory,
    version: str,
    policy: CallPolicy,
) -> None:
    """Send every distinct request that has no final outcome in the log, and log the outcomes in batches.

    Requests are deduplicated by key alone before their payloads are fetched. Text payloads are repartitioned across
    tasks and logged. Binary payloads are sent from the tasks that read them, so they are never shuffled.
    """
    completed = log.read().where(
        "call.error IS NULL" if policy.retry_failed else "call.settled"
    )
    deduplicated = summarize(
        requests.where("request_key IS NOT NULL"), ["request_key"], row_id="min(row_id)"
    )
    pending = materialize(
        deduplicated.join(completed, "request_key", "left_anti"), "requests"
    )
    num_batches = math.ceil(pending.count() / policy.requests_per_write)
    num_tasks = policy.tasks or requests.sparkSession.sparkContext.defaultParallelism
    is_binary = isinstance(requests.schema["request"].dataType, BinaryType)
    for batch_idx in range(num_batches):
        batch_keys = KeySet.of(
            pending.where(
                f"pmod(xxhash64(request_key), {num_batches}) = {batch_idx}"
            ).select("row_id")
        )
        batch = batch_keys.select(requests)
        partitioned = (
            batch.coalesce(num_tasks)
            if is_binary
            else batch.repartition(num_tasks, "request_key")
        )
        results = partitioned.withColumn(
            "call", _call_column("request", connect, policy)
        )
        log_columns = {
            "version": literal(version),
            "request": NULL_STRING if is_binary else "request",
        }
        log.append(
            project(
                results,
                "request_key",
                **log_columns,
                called_at="current_timestamp()",
                call="call",
            )
        )


def call_backend(
    df: DataFrame,
    request: str,
    connect: ConnectionFactory,
    version: str,
    policy: CallPolicy,
    row_id: str = "source_path",
    digest: str | None = None,
) -> DataFrame:
    """Add ``call``, a struct of the backend's ``reply`` to the expression ``request`` or the ``error`` it raised.

    Null requests are not sent, and ``row_id`` must be unique. ``connect`` runs once per task and returns the function
    that makes a call. ``version`` identifies the backend and its instructions, so changing either invalidates logged
    outcomes. If the rows already contain the SHA-256 of their request, pass it as ``digest`` so that only the requests
    being sent are read. Calls are executed eagerly; in a streaming query, call this once per micro-batch.
    """
    log = StoredTable(
        df.sparkSession,
        policy.log or new_scratch_path(df.sparkSession, "calls"),
        _LOG_SCHEMA,
    )
    digest = digest or f"sha2({request}, 256)"
    keyed = extend(df, request_key=f"sha2(concat({digest}, {literal(version)}), 256)")
    _call_and_log(
        project(keyed, "request_key", row_id=row_id, request=request),
        log,
        connect,
        version,
        policy,
    )
    outcomes = project(
        log.read(), "request_key", "called_at", call="struct(call.reply, call.error)"
    )
    latest = last_per_key(outcomes, ["request_key"], ["called_at"]).drop("called_at")
    return lookup(keyed, latest, ["request_key"]).drop("request_key")
