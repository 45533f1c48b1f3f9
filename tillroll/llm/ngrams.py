"""Character n-grams of words, packed into 64-bit integers so that Spark and NumPy can count and search them.

An n-gram holds up to four 16-bit symbols, with the last symbol in the lowest bits, so masking yields its suffixes. Each
word is left-padded with enough boundary symbols to complete its first n-grams, and right-padded with one.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import lengths_to_offsets, expand_ranges, to_utf8_buffers

ORDER = 4
SYMBOL_BITS = 16
BOUNDARY = ord(" ")

# Bitmasks selecting the last one, two, three and four symbols of an n-gram.
SUFFIX_MASKS = {1: 0xFFFF, 2: 0xFFFF_FFFF, 3: 0xFFFF_FFFF_FFFF, 4: -1}


def to_code_points(texts: pa.Array, before: str = "", after: str = "") -> np.ndarray:
    """Return the concatenated code points of all texts, wrapping each text in ``before`` and ``after``."""
    data, _ = to_utf8_buffers(pc.binary_join_element_wise(before, texts, after, ""))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to 16-bit symbols. The rare ones above U+FFFF share the otherwise unused surrogate range."""
    return np.where(
        code_points > 0xFFFF, 0xD800 + (code_points & 0x7FF), code_points
    ).astype(np.int64)


def extract_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and packed n-grams, with one n-gram ending at each character and end-of-word boundary."""
    symbols = to_symbols(
        to_code_points(words, chr(BOUNDARY) * (ORDER - 1), chr(BOUNDARY))
    )
    lengths = pc.utf8_length(words).to_numpy()
    word_idx, starts = expand_ranges(
        lengths_to_offsets(lengths + ORDER)[:-1], lengths + 1
    )
    ngrams = symbols[starts]
    for offset in range(1, ORDER):
        ngrams = ngrams << SYMBOL_BITS | symbols[starts + offset]
    return word_idx, ngrams


def count_ngrams(words: pa.Array, word_counts: np.ndarray) -> pa.Table:
    """Count the n-grams in ``words``, weighted by ``word_counts``, and return a ``(gram, uses)`` table."""
    word_idx, ngrams = extract_char_ngrams(words)
    table = pa.table({"gram": ngrams, "uses": word_counts[word_idx]})
    counts = table.group_by("gram", use_threads=False).aggregate([("uses", "sum")])
    return pa.table({"gram": counts["gram"], "uses": counts["uses_sum"]})


def aggregate_suffix_counts(
    partial_counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate partial counts of full-length n-grams into ``(*keys, size, gram, uses)`` for every suffix length."""
    ngram_counts = partial_counts.groupBy(*keys, "gram").agg(
        F.sum("uses").alias("uses")
    )
    suffixes = ", ".join(
        f"named_struct('size', {size}, 'gram', gram & {mask}L)"
        for size, mask in SUFFIX_MASKS.items()
    )
    exploded_df = ngram_counts.selectExpr(*keys, f"inline(array({suffixes}))", "uses")
    return exploded_df.groupBy(*keys, "size", "gram").agg(F.sum("uses").alias("uses"))
