"""Detect benchmark items in documents, ignoring case, punctuation and line breaks.

Each item-sized document window is fingerprinted with a SimHash of its word bigrams. A multi-index finds all item
fingerprints within a Hamming radius, and each candidate is verified exactly: the passage must contain enough of the
item's word shingles. Shingles are IDF-weighted, so wording shared by many items contributes little.

Each item's length and the length of its shortest span that counts as a leak are rounded down to a geometric sequence of
window sizes, and all of the item's windows of both sizes are indexed. This keeps the number of sliding window sizes
small and ensures that a verbatim copy, full or truncated, has a window at distance zero. A text shorter than a window
is compared in full.

Null and empty texts have no leaks, and neither does any text if the benchmark is empty. Texts are read in full and rows
are processed independently, so duplicate rows and null ids are preserved, and empty input gives empty output. Items
that are null or shorter than one shingle cannot be matched and are ignored, and duplicate items count once. Similarity
ties resolve to the first passage. Other columns pass through unless an output column has the same name.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import (
    find_sorted,
    lengths_to_offsets,
    map_texts,
    split_words,
    with_fields,
)
from tillroll.llm.hamming_index import HammingIndex, SlidingSimHash
from tillroll.operators.frames import lookup, project, summarize
from tillroll.sources.scratch import materialize

_FEATURE_WORDS, _LADDER_RATIO = 2, 1.3
_WINDOW_BATCH_SIZE = 8192

_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "start_word": pa.int64(), "similarity": pa.float64()}
)
_LEAKS_SCHEMA = pa.schema({"leaks": pa.list_(_LEAK_TYPE)})
_ITEM_SCHEMA = pa.schema(
    {"words": pa.list_(pa.int64()), "shingles": pa.list_(pa.int64())}
)


class LeakRules(NamedTuple):
    """Leak thresholds: maximum Hamming distance (``radius``) and minimum shingle weight share (``min_similarity``)."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)), np.uint64
    )
    return hashes[words.index], lengths_to_offsets(
        np.bincount(words.row, minlength=len(texts))
    )


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` consecutive word hashes."""
    num_shingles = max(len(words) - size + 1, 0)
    hashes = np.zeros(num_shingles, np.uint64)
    for start in range(size):
        hashes = (hashes ^ words[start : start + num_shingles]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes ^= hashes >> np.uint64(32)
    return hashes


def window_size(num_words: int) -> int:
    """Round an item's word count down to the nearest size in the geometric sequence of window sizes."""
    size = _FEATURE_WORDS
    while (next_size := math.ceil(size * _LADDER_RATIO)) <= num_words:
        size = next_size
    return size


@dataclass
class BenchmarkBlock:
    """Items that fit in one task's index: ``item_id``, hashed ``words``, sorted ``shingles`` and their ``weights``."""

    items: pa.Table
    rules: LeakRules

    @cached_property
    def indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Map each window size to a fingerprint index and each entry's ``(item, offset)``. Built lazily on workers."""
        fingerprints = defaultdict(list)
        locations = defaultdict(list)
        for item in range(len(self.items)):
            words = self._values("words", item).view(np.uint64)
            simhash = SlidingSimHash(hash_shingles(words, _FEATURE_WORDS), len(words))
            for size in {
                window_size(len(words)),
                window_size(self._shortest_leak(item)),
            }:
                item_fingerprints = simhash.fingerprints(size - _FEATURE_WORDS + 1)
                fingerprints[size].append(item_fingerprints)
                locations[size] += [
                    (item, offset) for offset in range(len(item_fingerprints))
                ]
        radius = self.rules.radius
        return {
            size: (
                HammingIndex(np.concatenate(fingerprints[size]), radius),
                locations[size],
            )
            for size in locations
        }

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best-matching passage for each leaked item in each text."""
        words, offsets = hash_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for batch_start in range(
            0, len(words) if self.indexes else 0, _WINDOW_BATCH_SIZE
        ):
            for row, start, item in sorted(
                self._candidates(words, offsets, batch_start)
            ):
                best_similarity = (
                    best_matches[row][item][-1] if item in best_matches[row] else 0
                )
                if best_similarity == 1:
                    continue
                similarity, start_word = self._verify(
                    words[offsets[row] : offsets[row + 1]], start, item
                )
                if (
                    similarity > best_similarity
                    and similarity >= self.rules.min_similarity
                ):
                    best_matches[row][item] = (
                        self.items["item_id"][item].as_py(),
                        start_word,
                        similarity,
                    )
        return [list(leaks.values()) for leaks in best_matches]

    def _shortest_leak(self, item: int) -> int:
        """Return the length in words of the item's shortest span that can reach ``min_similarity``."""
        shingles = hash_shingles(
            self._values("words", item).view(np.uint64), self.rules.shingle_words
        ).view(np.int64)
        weights = self._values("weights", item)
        cum_weights = np.append(
            0, np.cumsum(weights[find_sorted(self._values("shingles", item), shingles)])
        )
        # Allow a tolerance because similarities are rounded to nine decimal places before comparison.
        ends = cum_weights.searchsorted(
            cum_weights + (self.rules.min_similarity - 1e-9) * weights.sum()
        )
        span_lengths = (ends - np.arange(len(cum_weights)))[ends < len(cum_weights)]
        return (
            max(int(span_lengths.min(initial=len(shingles))), 1)
            + self.rules.shingle_words
            - 1
        )

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray, batch_start: int
    ) -> set[tuple[int, int, int]]:
        """Return ``(row, start, item)`` candidates for one batch of windows; ``start`` is the item's implied offset."""
        max_size = max(self.indexes)
        features = hash_shingles(
            words[batch_start : batch_start + _WINDOW_BATCH_SIZE + max_size],
            _FEATURE_WORDS,
        )
        simhash = SlidingSimHash(features, max_size)
        candidates = set()
        rows = np.arange(
            *offsets[:-1].searchsorted([batch_start, batch_start + _WINDOW_BATCH_SIZE])
        )
        lengths = offsets[rows + 1] - offsets[rows]
        for size, (index, locations) in self.indexes.items():
            if len(
                short_idx := np.flatnonzero((lengths < size) & (2 * lengths > size))
            ):
                fingerprints = simhash.fingerprints_at(
                    offsets[rows[short_idx]] - batch_start,
                    lengths[short_idx] - _FEATURE_WORDS + 1,
                )
                candidates.update(
                    (int(rows[short_idx[i]]), 0, locations[entry][0])
                    for i, entry in index.search(fingerprints)
                )
            for position, entry in index.search(
                simhash.fingerprints(size - _FEATURE_WORDS + 1)[:_WINDOW_BATCH_SIZE]
            ):
                row = int(offsets.searchsorted(batch_start + position, "right")) - 1
                item, offset = locations[entry]
                if batch_start + position + size <= offsets[row + 1]:
                    candidates.add(
                        (row, batch_start + position - int(offsets[row]) - offset, item)
                    )
        return candidates

    def _verify(self, words: np.ndarray, start: int, item: int) -> tuple[float, int]:
        """Return the item's weighted shingle containment in the passage at ``start`` and the first match's word offset.

        The passage is extended by a quarter of the item's length on each side to allow for inserted words.
        """
        length = len(self._values("words", item))
        passage_start = max(start - length // 4, 0)
        passage = hash_shingles(
            words[passage_start : start + length + length // 4],
            self.rules.shingle_words,
        )
        indices = find_sorted(self._values("shingles", item), passage.view(np.int64))
        weights = self._values("weights", item)
        matched = indices >= 0
        return round(
            weights[np.unique(indices[matched])].sum() / weights.sum(), 9
        ), passage_start + int(matched.argmax())

    def _values(self, column: str, item: int) -> np.ndarray:
        return self.items[column][item].values.to_numpy()


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's weighted ``items`` and the number of ``passes`` over the documents needed to search for them."""

    items: DataFrame
    rules: LeakRules
    passes: int
    blocks_per_pass: int

    def parts(self) -> Iterator[list[BenchmarkBlock]]:
        """Yield the blocks for each pass, collecting them to the driver one pass at a time."""
        for pass_index in range(self.passes):
            table = self.items.where(
                f"pmod(xxhash64(item_id, words), {self.passes}) = {pass_index}"
            ).toArrow()
            block_indices = np.array_split(np.arange(len(table)), self.blocks_per_pass)
            yield [
                BenchmarkBlock(table.take(indices), self.rules)
                for indices in block_indices
            ]


def index_benchmark(
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_words: int = 250_000,
    pass_words: int = 4_000_000,
) -> BenchmarkIndex:
    """Compute shingle weights for a benchmark (``item_id``, ``text``) and split it into blocks of ``block_words``.

    Blocks are sent to every task at a cost of 24 bytes per word, so a benchmark larger than ``pass_words`` is processed
    in multiple passes of about that size, with identical results. The cost per window grows with benchmark size and
    steeply with the radius, so use a radius of 7 or 3 for benchmarks with many thousands of items.
    """

    def hash_items(texts: pa.Array) -> tuple[list, list]:
        words, offsets = hash_words(texts)
        words_by_item = np.split(words, offsets[1:-1])
        shingles = [
            np.unique(hash_shingles(item, rules.shingle_words)).view(np.int64)
            for item in words_by_item
        ]
        return [item.view(np.int64) for item in words_by_item], shingles

    hashed = (
        with_fields(benchmark.select("item_id", "text"), hash_items, _ITEM_SCHEMA)
        .drop("text")
        .distinct()
    )
    items = materialize(
        hashed.withColumn("item", F.monotonically_increasing_id()), "items"
    ).where("size(shingles) > 0")
    num_items, num_words = items.selectExpr(
        "count(*)", "nvl(sum(size(words)), 0)"
    ).first()

    postings = project(items, "item", shingle="explode(shingles)")
    idf = summarize(postings, ["shingle"], weight=f"ln(1 + {num_items} / count(*))")
    weighted = lookup(postings, idf, ["shingle"])
    grouped = summarize(
        weighted, ["item"], pairs="sort_array(collect_list(struct(shingle, weight)))"
    )
    index_df = project(
        items.join(grouped, "item"),
        "item_id",
        "words",
        shingles="pairs.shingle",
        weights="pairs.weight",
    )
    num_passes = max(math.ceil(num_words / pass_words), 1)
    return BenchmarkIndex(
        index_df,
        rules,
        num_passes,
        max(math.ceil(num_words / num_passes / block_words), 1),
    )


def find_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Add or replace the ``leaks`` column, an array of ``(item_id, start_word, similarity)`` sorted by item."""

    def append_leaks(df: DataFrame, leaks: Column) -> DataFrame:
        return df.withColumn("leaks", F.sort_array(F.concat("leaks", leaks)))

    return _apply_in_passes(docs.withColumn("leaks", F.array()), index, append_leaks)


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop rows that leak a benchmark item, leaving all columns unchanged. No shuffle is required."""
    return _apply_in_passes(docs, index, lambda df, leaks: df.where(F.size(leaks) == 0))


def _apply_in_passes(
    docs: DataFrame,
    index: BenchmarkIndex,
    func: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply ``func`` to each pass's leaks, materializing between passes so a task holds only one pass's blocks."""
    for pass_index, blocks in enumerate(index.parts()):
        docs = func(
            materialize(docs, "searched") if pass_index else docs, _leaks_column(blocks)
        )
    return docs


def _leaks_column(blocks: list[BenchmarkBlock]) -> Column:
    def search_blocks(texts: pa.Array) -> list:
        leaks = [[] for _ in range(len(texts))]
        for block in blocks:
            # Cache the index across slices only if there is a single block, so only one index is in memory at a time.
            active_block = (
                block if len(blocks) == 1 else BenchmarkBlock(block.items, block.rules)
            )
            for text_leaks, new_leaks in zip(leaks, active_block.find(texts)):
                text_leaks += new_leaks
        return [leaks]

    return map_texts(search_blocks, _LEAKS_SCHEMA)["leaks"]
