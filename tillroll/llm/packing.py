"""Pack tokenized documents into training sequences with minimal padding.

Each document is split into full-length sequences and a remainder. ``packing_plan`` uses the histogram of remainder
lengths to decide which lengths share a sequence, and each remainder is assigned a slot by its rank among remainders of
the same length. Texts are tokenized once, and only the remainders are shuffled.

A null or empty text produces one piece containing only the end id, and an empty table produces no pieces. Texts are
never truncated, and duplicate rows and null ids are packed like any other row. The placement of equal-length pieces is
arbitrary, but deterministic once the pieces are materialized, so task retries give the same result. Only ``doc_id``
and ``text`` are read, so other columns cannot cause name collisions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    slices,
    sanitize_text,
)
from tillroll.llm.packing_plan import Slot, plan_packing
from tillroll.llm.tokenizing import TextEncoder
from tillroll.operators.frames import extend, project, summarize
from tillroll.sources.scratch import materialize

WINDOW, END_ID, ID_BYTES = 1024, 0, 4

_MIN_SLICES, _MAX_SLICE_ROWS = 4096, 100_000
_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_COLUMNS = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into full windows and a remainder."""

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"]):
                encoded = encoder.encode(batch["text"][rows].cast(pa.string()))
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                    "<u4"
                )
                totals = np.diff(offsets) + 1
                row_idx, piece_idx = expand_ranges(
                    np.zeros_like(totals), -(-totals // window)
                )
                lengths = np.minimum(totals[row_idx] - piece_idx * window, window)
                buffers = [
                    None,
                    pa.py_buffer(
                        (lengths_to_offsets(lengths) * ID_BYTES).astype(np.int32)
                    ),
                    pa.py_buffer(ids),
                ]
                packed = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
                columns = [
                    batch["doc_id"][rows].take(row_idx),
                    piece_idx * window,
                    lengths,
                    totals[row_idx],
                    packed,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
                )

    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = WINDOW,
    end_id: int = END_ID,
    max_gap: int = 8,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the piece's token offset in its document.
    Sequence ids are unique but not consecutive. At most one sequence has more than ``max_gap`` unused positions:
    remainders that would leave a larger gap are split again. With ``max_gap=window`` remainders are never split.
    """
    pieces_with_id = split_into_pieces(docs, encoder, window, end_id).withColumn(
        "piece", F.monotonically_increasing_id()
    )
    pieces = materialize(pieces_with_id, "pieces", compression="zstd")
    remainders = pieces.where(f"length < {window:d}")
    histogram = np.zeros(window, np.int64)
    for length, count in remainders.groupBy("length").count().collect():
        histogram[length] = count

    # The plan is safe to broadcast: it has only a few slots per possible length, regardless of corpus size.
    plan_schema = ", ".join(f"{name} BIGINT" for name in Slot._fields)
    plan = F.broadcast(
        docs.sparkSession.createDataFrame(plan_packing(histogram, max_gap), plan_schema)
    )
    ranked = _rank_within_length(remainders, histogram)
    assigned = ranked.join(plan, "length").where("rank - first BETWEEN 0 AND count - 1")
    positioned = extend(
        assigned,
        position="position + (rank - first) DIV run * stride + (rank - first) % run * length",
    )
    full_pieces = extend(
        pieces.where(f"length = {window:d}"),
        sequence_id=f"piece + {histogram.sum()}",
        offset="0L",
    )
    return full_pieces.select(*_COLUMNS).union(
        _split_at_sequence_boundaries(positioned, window).select(*_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = END_ID
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to the window size unless ``n_tokens`` is a power of two.
    """
    sorted_ids_sql = "sort_array(collect_list(struct(offset, ids))).ids"
    concat_sql = f"aggregate({sorted_ids_sql}, X'', (done, ids) -> concat(done, ids))"
    sequences = summarize(
        pieces, ["sequence_id"], n_tokens="sum(length)", ids=concat_sql
    )
    padded_sql = f"rpad(ids, {window * ID_BYTES}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}')"
    return extend(sequences, ids=f"IF(bit_count(n_tokens) = 1, ids, {padded_sql})")


def _rank_within_length(remainders: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are salted across slices to avoid skew."""
    rows_per_slice = min(histogram.sum() // _MIN_SLICES + 1, _MAX_SLICE_ROWS)
    slice_counts = ",".join(str(count // rows_per_slice + 1) for count in histogram)
    salted = extend(
        remainders,
        slice=f"pmod(xxhash64(piece), from_json('[{slice_counts}]', 'ARRAY<BIGINT>')[int(length)])",
    )
    sizes = summarize(salted, ["length", "slice"], size="count(*)")
    offsets = project(
        sizes,
        "length",
        "slice",
        before="sum(size) OVER (PARTITION BY length ORDER BY slice) - size",
    )
    numbered = extend(
        salted,
        place="row_number() OVER (PARTITION BY length, slice ORDER BY doc_id, piece)",
    )
    return extend(
        numbered.join(offsets, ["length", "slice"]), rank="before + place - 1"
    )


def _split_at_sequence_boundaries(pieces: DataFrame, window: int) -> DataFrame:
    """Convert global token positions to sequence ids and offsets, splitting pieces that cross a sequence boundary."""
    with_capacity = extend(pieces, room=f"{window:d} - position % {window:d}")
    parts = extend(
        with_capacity, skipped="explode(IF(length > room, array(0L, room), array(0L)))"
    )
    resized = extend(
        parts,
        length="IF(skipped = 0, least(length, room), length - room)",
        position="position + skipped",
    )
    return extend(
        resized,
        start="start + skipped",
        ids=f"substring(ids, int(skipped * {ID_BYTES}) + 1, int(length * {ID_BYTES}))",
        sequence_id=f"position DIV {window:d}",
        offset=f"position % {window:d}",
    )
