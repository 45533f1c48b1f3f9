"""SimHash over sliding windows, and multi-index hashing to search fingerprints (Norouzi, Punjani and Fleet, 2012)."""

import numpy as np

from tillroll.llm.batches import lengths_to_offsets, expand_ranges

BLOCKS = 4

_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)
_CANDIDATE_BATCH_SIZE = 1 << 20


class SlidingSimHash:
    """Computes the SimHash of any window of up to ``max_window_size`` feature hashes from per-bit prefix sums.

    Several counters are packed into each 64-bit integer. The prefix sums overflow into adjacent counters, but the
    difference of two sums is still exact, because no count within a single window overflows its counter.
    """

    def __init__(self, feature_hashes: np.ndarray, max_window_size: int):
        self.counter = np.min_scalar_type(max_window_size)
        bits = np.zeros((len(feature_hashes) + 1, 64), self.counter)
        bits[1:] = np.unpackbits(feature_hashes.view(np.uint8)).reshape(-1, 64)
        self.sums = np.cumsum(bits.view(np.uint64), axis=0)

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of ``window_size`` features."""
        bit_counts = (
            self.sums[window_size:] - self.sums[: max(len(self.sums) - window_size, 0)]
        ).view(self.counter)
        return np.packbits(bit_counts > window_size // 2).view(np.uint64)

    def fingerprints_at(
        self, starts: np.ndarray, window_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the fingerprints of the windows with the given start positions and sizes."""
        bit_counts = (self.sums[starts + window_sizes] - self.sums[starts]).view(
            self.counter
        )
        return np.packbits(bit_counts > window_sizes[:, None] // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a query.

    Fingerprints are split into four 16-bit blocks. Two within the radius differ by at most ``radius // 4`` bits in some
    block, so each is indexed under all block values within that distance, and a query probes one bucket per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // BLOCKS]
        self.tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=len(_BLOCK_VALUES))
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                )
            )
        max_bucket_size = max(np.diff(offsets).max() for _, offsets, _ in self.tables)
        self.queries_at_once = _CANDIDATE_BATCH_SIZE // max(max_bucket_size, 1) + 1

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for batch_start in range(0, len(queries), self.queries_at_once):
            batch = queries[batch_start : batch_start + self.queries_at_once]
            for block, (occupied, offsets, entries) in zip(
                batch.view(np.uint16).reshape(-1, BLOCKS).T, self.tables
            ):
                keys = block.astype(np.intp)
                hits = np.flatnonzero(occupied[keys])
                bucket_starts = offsets[keys[hits]]
                hit_idx, positions = expand_ranges(
                    bucket_starts, offsets[keys[hits] + 1] - bucket_starts
                )
                query_idx = hits[hit_idx]
                candidate_idx = entries[positions]
                matches = np.flatnonzero(
                    np.bitwise_count(
                        batch[query_idx] ^ self.fingerprints.take(candidate_idx)
                    )
                    <= self.radius
                )
                pairs.update(
                    zip(
                        (batch_start + query_idx[matches]).tolist(),
                        candidate_idx[matches].tolist(),
                    )
                )
        return pairs
