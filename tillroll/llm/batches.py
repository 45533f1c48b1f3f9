"""Vectorised text processing on Arrow batches, sliced to keep per-task memory usage stable."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SLICE_BYTES = 2 * 1024**2


def sanitize_text(column: str) -> Column:
    """Make a text column safe to read in Python by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    func: Callable[[pa.Array], Sequence], schema: pa.Schema, column: str = "text"
) -> Column:
    """Compute a struct matching ``schema`` for each text. ``func`` maps a slice of texts to one sequence per field.

    Only the text is sent to Python. The other columns stay in the JVM, so no join or shuffle is needed.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(schema))]
        for row_slice in slices(texts):
            values = func(texts[row_slice].cast(pa.string()))
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(values, schema, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(schema)))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(evaluate, from_arrow_schema(schema))(sanitize_text(column))


def with_fields(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    column: str = "text",
) -> DataFrame:
    """Add the fields returned by ``map_texts`` as columns, replacing existing columns with the same names."""
    result = map_texts(func, schema, column)
    return df.withColumns({name: result[name] for name in schema.names})


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, with the total length as the last offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of ``to_utf8_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the last offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + length)`` into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the sorted ``table``, or -1 if not found."""
    if not len(table):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[indices] == keys, indices, -1)


def find_strings(table: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the index of each string key in ``table``, or -1 if not found."""
    return pc.index_in(keys, value_set=table).fill_null(-1).to_numpy()


class Words(NamedTuple):
    """Dictionary-encoded words in input order. Word ``i`` is ``distinct[index[i]]`` and belongs to text ``row[i]``."""

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray


def split_words(texts: pa.Array, *, digits: bool = True) -> Words:
    """Tokenize texts into lowercase words made of letters and, if ``digits`` is true, digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    is_word_char = bytes.isalnum if digits else bytes.isalpha
    byte_map = bytes(
        byte if byte > 127 or is_word_char(bytes([byte])) else ord(" ")
        for byte in range(256)
    )
    data, offsets = to_utf8_buffers(normalized)
    word_lists = pc.ascii_split_whitespace(
        from_utf8_buffers(
            np.frombuffer(data.tobytes().translate(byte_map), np.uint8), offsets
        )
    )
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(non_empty)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy())
