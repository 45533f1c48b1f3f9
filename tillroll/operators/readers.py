"""The pluggable reader interface for the three model-backed stages: parsing, extraction and recommendation.

Each stage runs its readers as a fallback chain, trying them in order until one returns a result for the row. This
lets cheap rules run first, stored replies next, and a paid model last.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from tillroll.functions.sql import NULL_STRING, literal
from tillroll.operators.frames import KeySet, compute_once, extend

# Up to this many keys, broadcasting them is cheaper than counting the replies.
MAX_PREFILTER_KEYS = 50_000


class Reader(Protocol):
    """A parser, extractor or recommender.

    Four optional members reduce the cost of a refresh. A parser sets ``reads_bytes = False`` if it does not read
    ``content``, and ``repeatable = True`` if its output depends only on the bytes. A recommender that can detect when
    its answers change defines a ``stamp`` method; see ``recommend.compute_recommendation_fingerprints``. A reader of
    stored answers that needs only their lookup keys sets ``keys_only = True``.
    """

    @property
    def name(self) -> str:
        """The identifier stored with every answer from this reader."""

    def answer(
        self, rows: DataFrame, pending_condition: str, /, *tables: DataFrame
    ) -> DataFrame:
        """Return the same rows with an ``answer`` column: JSON text, or null to fall back to the next reader.

        Only rows matching ``pending_condition`` need an answer. The last of ``tables`` is the stage's input, which is
        cheaper to re-read than ``rows``. For recommenders, it is preceded by the accounts table.
        """


def needs_keys_only(reader: object) -> bool:
    """Return whether the reader accepts just the requested keys in place of the full stage input."""
    return getattr(reader, "keys_only", False)


def prefilter_replies(replies: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Filter stored replies before they are decoded or shuffled, if ``requests`` has few keys.

    With as many requests as replies, as in an initial load, broadcasting the keys would save almost nothing.
    """
    if requests.isStreaming:
        return replies
    keys = KeySet.of(requests.select(key))
    return (
        replies
        if keys.count > MAX_PREFILTER_KEYS and keys.count >= replies.count()
        else keys.narrow(replies)
    )


def run_readers_with_fallback(
    rows: DataFrame,
    readers: Sequence[Reader],
    *tables: DataFrame,
    into: str,
    source: str,
    where: str = "true",
    keys: DataFrame | None = None,
) -> DataFrame:
    """For each row matching ``where``, add the first non-null answer as ``into`` and its reader's name as ``source``.

    ``keys`` must include every key in ``rows``. Keys-only readers receive it in place of the stage input.
    """
    rows = extend(rows, **{into: NULL_STRING, source: NULL_STRING})
    pending_condition = f"({into} IS NULL AND {where})"
    for reader in readers:
        inputs = (
            (*tables[:-1], keys)
            if keys is not None and needs_keys_only(reader)
            else tables
        )
        answered = compute_once(
            reader.answer(rows, pending_condition, *inputs),
            "answer",
            f"IF({pending_condition}, answer, NULL)",
        )
        updates = {
            into: f"nvl({into}, answer)",
            source: f"nvl2(answer, {literal(reader.name)}, {source})",
        }
        rows = extend(answered, **updates).drop("answer")
    return rows
