"""Noisy-channel text deobfuscation: ``1d10t``, ``id*ot``, ``i d i o t`` and ``idiooot`` become ``idiot``.

Each observed character adds arcs to a lattice: it can be kept, substituted with a lookalike letter, or deleted. The
channel model scores the arcs, a character language model scores the letters they emit, and the Viterbi algorithm
finds the lowest-cost path. All costs are negative log probabilities (natural log).
"""

import functools
import itertools
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.batches import (
    find_sorted,
    lengths_to_offsets,
    expand_ranges,
    slices,
    split_words,
    to_utf8_buffers,
    sanitize_text,
)
from tillroll.llm.ngrams import (
    BOUNDARY,
    SUFFIX_MASKS,
    ORDER,
    SYMBOL_BITS,
    to_code_points,
    count_ngrams,
    to_symbols,
    aggregate_suffix_counts,
    extract_char_ngrams,
)

# Candidate letters for each digit, symbol or Cyrillic homoglyph. An asterisk between two letters masks any vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "<": "c",
    "#": "h",
    "€": "e",
    "£": "l",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "к": "k",
    "м": "m",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "т": "t",
    "у": "y",
}
# Characters inserted between letters to break up a word: visible separators, soft hyphen and zero-width characters.
SEPARATORS = " .,-_*/~·•\xad\N{ZERO WIDTH SPACE}\N{ZWNJ}\N{ZWJ}\N{WORD JOINER}\N{BOM}"
RARE_IN_WORDS = "0123456789$"
SENTENCE_PUNCTUATION = ".,;:?\"'"

LEET_COST = 2.0
SYMBOL_IN_WORD_COST = 3.0
SEPARATOR_COST = 2.5
# Between two isolated characters the preference is reversed: a separator is likely and a word boundary is not.
SPELLED_OUT_SEPARATOR_COST = 0.1
SPELLED_OUT_BREAK_COST = 3.0
DOUBLED_COST = 8.0
ELONGATION_COST = 0.3
BACKOFF_COST = 2.5
UNKNOWN_LETTER_COST = 12.0

_FRAGMENT_CHARS, _MIN_FRAGMENTS = 2, 3
_SEGMENT_CHARS = 96
_SEGMENTS_AT_ONCE = 8192
_FORKS_AT_ONCE = 16_384
_TERMS_AT_ONCE = 64
_OPENING_LETTERS = 5
_GUESSING_PASSES = 3
_LITERAL, _DROPPED = 0, 1
_SLOT_BITS = 18
_SLOT_FACTOR = 0x61C8_8646_80B5_83EB
_MAX_SUBSTITUTIONS = max(map(len, LEETSPEAK.values()))
_HISTORY_MASK = SUFFIX_MASKS[ORDER - 1]
_WORD_START = sum(BOUNDARY << SYMBOL_BITS * position for position in range(ORDER - 1))


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model with backoff that scores a symbol given the previous three. ``grams`` is sorted.

    ``sought`` lists target terms that are also matched across spaces. A trailing asterisk marks a prefix.
    """

    grams: np.ndarray
    uses: np.ndarray
    costs: np.ndarray
    sought: tuple[str, ...] = ()

    @classmethod
    def of(cls, grams: np.ndarray, uses: np.ndarray) -> Self:
        """Build a model from n-gram counts of every order. Counts of duplicate n-grams are summed."""
        grams, inverse = np.unique(grams, return_inverse=True)
        uses = np.bincount(inverse, uses)
        _, history = np.unique(grams >> SYMBOL_BITS, return_inverse=True)
        return cls(
            grams,
            uses,
            -np.log(uses / (np.bincount(history, uses)[history] + 1)).astype(
                np.float32
            ),
        )

    def favouring(self, words: pa.Array, weights: np.ndarray) -> Self:
        """Return a model with ``words`` added to the corpus. ``weights`` are fractions of the corpus word count."""
        word_idx, grams = extract_char_ngrams(words)
        counts = (weights * self.uses[self.grams == BOUNDARY].sum())[word_idx]
        suffixes = [grams & mask for mask in SUFFIX_MASKS.values()]
        return self.of(
            np.concatenate([self.grams, *suffixes]),
            np.concatenate([self.uses, np.tile(counts, ORDER)]),
        )

    def seeking(self, terms: list[str]) -> Self:
        """Return a model that targets ``terms``, sorted longest first so that a prefix cannot shadow a longer term."""
        return replace(
            self,
            sought=tuple(
                sorted(set(terms), key=lambda term: (-len(term.rstrip("*")), term))
            ),
        )

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's last symbol, caching recent lookups."""
        cached_grams, cached_costs = self._lately_priced
        slots = grams * _SLOT_FACTOR >> 64 - _SLOT_BITS
        result = cached_costs[slots]
        misses = np.flatnonzero(cached_grams[slots] != grams)
        if len(misses):
            grams, slots = grams[misses], slots[misses]
            result[misses], cached_grams[slots] = self._searched_cost(grams), grams
            is_cached = cached_grams[slots] == grams
            cached_costs[slots[is_cached]] = result[misses[is_cached]]
        return result

    @functools.cached_property
    def _lately_priced(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache holding the most recent n-gram and its cost for each hash slot."""
        grams = np.zeros(1 << _SLOT_BITS, np.int64)
        return grams, self._searched_cost(grams[:1]).repeat(len(grams))

    def _searched_cost(self, grams: np.ndarray) -> np.ndarray:
        result = np.full(
            len(grams), UNKNOWN_LETTER_COST + (ORDER - 1) * BACKOFF_COST, np.float32
        )
        unmatched = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            indices = find_sorted(self.grams, grams[unmatched] & SUFFIX_MASKS[order])
            found = indices >= 0
            result[unmatched[found]] = (
                self.costs[indices[found]] + (ORDER - order) * BACKOFF_COST
            )
            unmatched = unmatched[~found]
        return result


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit an unpruned character n-gram model on the unobfuscated words in the ``text`` column."""
    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        _count_plain_ngrams, "gram BIGINT, uses BIGINT"
    )
    counts = aggregate_suffix_counts(partial_counts).select("gram", "uses").toArrow()
    return CharacterModel.of(counts["gram"].to_numpy(), counts["uses"].to_numpy())


def _count_plain_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["text"]):
            words = split_words(batch["text"][rows].cast(pa.string()))
            is_alpha = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
            counts = count_ngrams(
                words.distinct.filter(is_alpha), np.bincount(words.index)[is_alpha]
            )
            grams = counts["gram"].to_numpy()
            is_elongated = (grams ^ grams >> SYMBOL_BITS) & SUFFIX_MASKS[2] == 0
            yield from counts.filter(~is_elongated).to_batches()


def deobfuscate(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return each text's most likely plain form: lowercase, single-spaced, no sentence punctuation around words."""
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    )
    tokens = pc.ascii_trim(token_lists.flatten(), SENTENCE_PUNCTUATION)
    row_ids = pc.list_parent_indices(token_lists).to_numpy()
    starts = _lattice_starts(
        pc.utf8_length(tokens).to_numpy() <= _FRAGMENT_CHARS, row_ids
    )
    starts = starts[
        ~_is_term_continuation(
            pa.ListArray.from_arrays(token_lists.offsets, tokens), model.sought
        )[starts]
    ]
    spans = pc.binary_join(
        pa.ListArray.from_arrays(np.append(starts, len(row_ids)), tokens), " "
    ).dictionary_encode()
    decoded = decode(_normalize_styled_letters(spans.dictionary), model).take(
        spans.indices
    )
    row_offsets = lengths_to_offsets(np.bincount(row_ids[starts], minlength=len(texts)))
    return pc.binary_join(pa.ListArray.from_arrays(row_offsets, decoded), " ")


def _normalize_styled_letters(spans: pa.Array) -> pa.Array:
    """Convert full-width, circled, bold and other styled letters to plain ones using NFKC normalization."""
    is_styled = pc.match_substring_regex(spans, r"[^\x00-\x{1FFF}]")
    normalized = [
        unicodedata.normalize("NFKC", span).lower()
        for span in spans.filter(is_styled).to_pylist()
    ]
    return pc.replace_with_mask(spans, is_styled, pa.array(normalized, pa.string()))


def _lattice_starts(is_short: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return each lattice's first token index. A run of short tokens may be a spaced-out word, so it shares one."""
    continues_run = np.zeros(len(row_ids), bool)
    continues_run[1:] = is_short[1:] & is_short[:-1] & (row_ids[1:] == row_ids[:-1])
    run_ids = np.cumsum(~continues_run)
    return np.flatnonzero(
        ~continues_run | (np.bincount(run_ids)[run_ids] < _MIN_FRAGMENTS)
    )


def _is_term_continuation(tokens: pa.ListArray, terms: tuple[str, ...]) -> np.ndarray:
    """Flag tokens that continue a match of one of the ``terms`` that started in an earlier token.

    Tokens contain no whitespace, so tabs can mark token starts and carriage returns can delimit matches.
    A much cheaper prefix search first filters out texts that cannot contain a match.
    """
    in_match = np.zeros(len(tokens.values), bool)
    if not terms:
        return in_match
    texts = _normalize_styled_letters(
        pc.binary_join_element_wise("\t", pc.binary_join(tokens, " \t "), "", " ")
    )
    row_ids = pc.list_parent_indices(tokens).to_numpy()
    for term_batch in itertools.batched(terms, _TERMS_AT_ONCE):
        prefix_patterns = sorted(
            {
                _obfuscated_word_pattern(term.rstrip("*")[:_OPENING_LETTERS])
                for term in term_batch
            }
        )
        is_candidate = pc.match_substring_regex(
            texts, "|".join(prefix_patterns)
        ).to_numpy(zero_copy_only=False)
        if not is_candidate.any():
            continue
        candidates = texts.filter(is_candidate)
        boundary = _word_boundary_pattern(candidates)
        pattern = "|".join(
            _obfuscated_word_pattern(term.rstrip("*"))
            + ("" if term.endswith("*") else boundary)
            for term in term_batch
        )
        data, _ = to_utf8_buffers(
            pc.replace_substring_regex(
                candidates, f"{boundary}(?:{pattern})", "\r\\0\r"
            )
        )
        token_starts, match_bounds = (
            np.flatnonzero(data == ord(char)) for char in "\t\r"
        )
        in_match[is_candidate[row_ids]] |= (
            match_bounds.searchsorted(token_starts) % 2 == 1
        )
    return in_match


def _escape_chars(signs: Iterable[str]) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in signs)


def _word_boundary_pattern(texts: pa.Array) -> str:
    """Build a regex class of the characters in ``texts`` except letters and tabs. A Unicode-wide one builds slowly."""
    unique_chars = pa.array(
        map(chr, pc.unique(to_code_points(texts)).to_pylist()), pa.string()
    )
    boundary_chars = unique_chars.filter(
        pc.match_substring_regex(unique_chars, r"[^\pL\t]")
    )
    return f"[{_escape_chars(boundary_chars.to_pylist())}]"


def _obfuscated_word_pattern(word: str) -> str:
    """Build a regex for ``word`` that allows substituted letters, repeated letters and separators between letters."""
    *leading, last = (
        _escape_chars(
            letter
            + "".join(char for char, letters in LEETSPEAK.items() if letter in letters)
        )
        for letter in word
    )
    return (
        "".join(
            rf"[{chars}][{chars}{_escape_chars(SEPARATORS)}\t]*" for chars in leading
        )
        + f"[{last}]+"
    )


class Lattice:
    """Decoding lattice over a character sequence, with arcs that keep, delete or substitute each character."""

    def __init__(self, code_points: np.ndarray):
        self.letter = np.strings.isalpha(code_points.view("U1"))
        self.literal = np.where(self.letter, to_symbols(code_points), BOUNDARY)
        self.literal_cost = np.float32(SYMBOL_IN_WORD_COST) * np.isin(
            code_points, list(map(ord, RARE_IN_WORDS))
        )

        self.readings = np.zeros(
            (max(map(ord, LEETSPEAK)) + 2, _MAX_SUBSTITUTIONS), np.int64
        )
        for char, letters in LEETSPEAK.items():
            self.readings[ord(char), : len(letters)] = list(map(ord, letters))
        self.sign = np.minimum(code_points, len(self.readings) - 1)
        self.sign[
            (code_points == ord("*"))
            & ~(np.roll(self.letter, 1) & np.roll(self.letter, -1))
        ] = 0
        is_leet = (self.readings[:, 0] > 0)[self.sign]

        is_separator = np.isin(code_points, list(map(ord, SEPARATORS)))
        self.drop_cost = np.where(is_separator, np.float32(SEPARATOR_COST), np.inf)
        spelled_out, interior = _find_spelled_out_separators(
            is_separator, code_points == ord("\n")
        )
        self.drop_cost[spelled_out], self.literal_cost[interior] = (
            SPELLED_OUT_SEPARATOR_COST,
            SPELLED_OUT_BREAK_COST,
        )

        non_separators = np.flatnonzero(~is_separator)
        repeated = (np.diff(code_points[non_separators], prepend=0) == 0) & (
            self.letter | is_leet
        )[non_separators]
        self.drop_cost[non_separators[repeated]] = DOUBLED_COST
        tripled = repeated & np.roll(repeated, 1)
        doubled_run = repeated & np.roll(repeated, 2) & np.roll(repeated, -2)
        elongated = (
            tripled
            | np.roll(tripled, -1)
            | doubled_run
            | np.roll(doubled_run, 2)
            | np.roll(doubled_run, -2)
        )
        self.drop_cost[non_separators[elongated]] = ELONGATION_COST
        self.forks = is_leet | np.isfinite(self.drop_cost)

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's arc symbols (0 for none) and arc costs (infinite if the arc does not exist)."""
        substitutions = self.readings[self.sign[positions]]
        symbols = np.column_stack(
            [self.literal[positions], np.zeros(len(positions), np.int64), substitutions]
        )
        leet_costs = np.where(substitutions > 0, LEET_COST, np.inf)
        return symbols, np.column_stack(
            [self.literal_cost[positions], self.drop_cost[positions], leet_costs]
        )

    @functools.cached_property
    def open_arcs(self) -> tuple[np.ndarray, ...]:
        """Sparse arc table: each position's offset and arc count, then each valid arc's index, symbol and cost."""
        branch_points = np.flatnonzero(self.forks)
        size = len(self.forks)
        starts = np.arange(size)
        counts = np.ones(size, np.int8)
        chunks = [
            (
                np.full(size, _LITERAL, np.int8),
                self.literal.astype(np.int32),
                self.literal_cost,
            )
        ]
        for positions in np.split(
            branch_points, range(_FORKS_AT_ONCE, len(branch_points), _FORKS_AT_ONCE)
        ):
            symbols, costs = self.arcs(positions)
            position_idx, arc = valid = np.nonzero(np.isfinite(costs))
            counts[positions] = np.bincount(position_idx)
            chunks.append(
                (
                    arc.astype(np.int8),
                    symbols[valid].astype(np.int32),
                    costs[valid].astype(np.float32),
                )
            )
        starts[branch_points] = size + lengths_to_offsets(counts[branch_points])[:-1]
        return starts, counts, *map(np.concatenate, zip(*chunks))


def _find_spelled_out_separators(
    is_separator: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    """Return the positions of separators between isolated characters, as in ``i.d.i.o.t``, and the interior subset.

    The first and last separator of a run are not interior, since they may delimit a one-letter word.
    """
    is_gap = np.concatenate([[True], is_separator | end, [True]])
    non_separators = np.flatnonzero(~is_separator)
    is_isolated = (is_gap[:-2] & is_gap[2:] & ~end)[non_separators]
    pairs = np.flatnonzero(is_isolated[:-1] & is_isolated[1:])
    interior = pairs[1:-1][pairs[2:] - pairs[:-2] == 2]
    return [
        expand_ranges(
            non_separators[left] + 1,
            non_separators[left + 1] - non_separators[left] - 1,
        )[1]
        for left in (pairs, interior)
    ]


def decode(spans: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the lowest-cost decoding of each text span. Spans without letters, such as numbers, are unchanged.

    Long spans are split into segments and decoded in batches, with the same result as decoding them whole.
    """
    if not len(spans) or not len(model.grams):
        return spans
    code_points = to_code_points(spans, after="\n")
    lattice = Lattice(code_points)
    offsets = lengths_to_offsets(pc.utf8_length(spans).to_numpy() + 1)
    has_branch, has_letter = (
        np.logical_or.reduceat(mask, offsets[:-1])
        for mask in (lattice.forks, lattice.letter)
    )
    span_starts = offsets[:-1][has_branch & has_letter]
    span_ends = offsets[1:][has_branch & has_letter]
    span_ids, segment_idx = expand_ranges(
        np.zeros_like(span_starts), -((span_starts - span_ends) // _SEGMENT_CHARS)
    )
    starts = span_starts[span_ids] + segment_idx * _SEGMENT_CHARS
    lengths = np.minimum(span_ends[span_ids] - starts, _SEGMENT_CHARS)
    before = _segment_entry_histories(lattice, model, span_ids, starts, lengths)
    after = np.roll(before, -1)

    best_arcs = np.full(len(code_points), _LITERAL, np.int8)
    for batch_start in range(0, len(starts), _SEGMENTS_AT_ONCE):
        batch = slice(batch_start, batch_start + _SEGMENTS_AT_ONCE)
        for positions, arcs in _viterbi(
            lattice, model, starts[batch], lengths[batch], before[batch], after[batch]
        ):
            best_arcs[positions] = arcs
    substituted = np.flatnonzero(best_arcs > _DROPPED)
    decoded = code_points.copy()
    decoded[substituted] = lattice.arcs(substituted)[0][
        np.arange(len(substituted)), best_arcs[substituted]
    ]
    decoded_text = decoded[best_arcs != _DROPPED].tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([decoded_text[:-1]]), "\n").flatten()


def _outgoing_arcs(lattice: Lattice, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the path index, arc, symbol and cost of every arc leaving ``positions``."""
    starts, counts, arc, symbol, cost = lattice.open_arcs
    path, indices = expand_ranges(starts[positions], counts[positions])
    return path, arc[indices], symbol[indices], cost[indices]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _best_path_per_state(state: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost path to each state, in state order. Ties go to the first path."""
    order = state.argsort(kind="stable")
    is_start = _is_run_start(state[order])
    cost = cost[order]
    run_ids = is_start.cumsum() - 1
    min_cost = cost[is_start]
    np.minimum.at(min_cost, run_ids, cost)
    ties = np.flatnonzero(cost == min_cost[run_ids])
    return order[ties[_is_run_start(run_ids[ties])]]


def _extend_paths(
    lattice: Lattice,
    model: CharacterModel,
    positions: np.ndarray,
    history: np.ndarray,
    cost: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Extend the paths at the sorted ``positions`` by one character and return their parent, arc, history and cost.

    When several paths reach the same position with the same history, only the lowest-cost one is kept.
    """
    path, arc, symbol, arc_cost = _outgoing_arcs(lattice, positions)
    history = history[path]
    cost = cost[path] + arc_cost

    emits_symbol = (arc != _DROPPED) & ((symbol != BOUNDARY) | (history != _WORD_START))
    grams = history[emits_symbol] << SYMBOL_BITS | symbol[emits_symbol]
    cost[emits_symbol] += model.cost(grams)
    history[emits_symbol] = grams & _HISTORY_MASK
    history[symbol == BOUNDARY] = _WORD_START

    best = _best_path_per_state(
        _is_run_start(positions).cumsum()[path] << SYMBOL_BITS * (ORDER - 1) | history,
        cost,
    )
    return path[best], arc[best], history[best], cost[best]


def _segment_entry_histories(
    lattice: Lattice,
    model: CharacterModel,
    span_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each segment's entry history on the best path through its whole span.

    Each segment starts from an initial guess and is recomputed until its entry states match the previous segment's
    exit states. The guess's effect decays quickly, so two passes almost always converge. The rest runs sequentially.
    """
    has_next = np.diff(span_ids, append=-1) == 0
    stale = has_next | np.roll(has_next, 1)
    entries = dict.fromkeys(np.flatnonzero(stale).tolist(), {_WORD_START: 0.0})
    backpointers = {}
    passes = 0
    while len(pending := np.flatnonzero(stale)):
        if (passes := passes + 1) > _GUESSING_PASSES:
            pending = pending[np.diff(span_ids[pending], prepend=-1) != 0]
        for batch in np.split(
            pending, range(_SEGMENTS_AT_ONCE, len(pending), _SEGMENTS_AT_ONCE)
        ):
            stale[batch] = False
            exits = _segment_exit_states(
                lattice,
                model,
                starts[batch],
                lengths[batch],
                [entries[segment] for segment in batch],
            )
            for segment, (costs, entry_by_exit) in zip(batch.tolist(), exits):
                backpointers[segment] = entry_by_exit
                if has_next[segment] and costs != entries[segment + 1]:
                    entries[segment + 1], stale[segment + 1] = costs, True

    histories = np.full(len(starts) + 1, _WORD_START)
    for segment in reversed(backpointers):
        histories[segment] = backpointers[segment][histories[segment + 1]]
    return histories[:-1]


def _segment_exit_states(
    lattice: Lattice,
    model: CharacterModel,
    starts: np.ndarray,
    lengths: np.ndarray,
    entries: list[dict[int, float]],
) -> list[tuple[dict[int, float], dict[int, int]]]:
    """For each segment, map exit histories to their cost above the minimum and to their origin in ``entries``."""
    segment = np.repeat(np.arange(len(starts)), list(map(len, entries)))
    history = origin = np.array([history for states in entries for history in states])
    cost = np.array([cost for states in entries for cost in states.values()])
    exits = [({}, {}) for _ in entries]
    min_cost = np.full(len(starts), np.inf)
    for step in range(lengths.max()):
        path, _, history, cost = _extend_paths(
            lattice, model, starts[segment] + step, history, cost
        )
        segment, origin = segment[path], origin[path]
        if (ended := lengths[segment] == step + 1).any():
            np.minimum.at(min_cost, segment[ended], cost[ended])
            states = (
                values[ended].tolist()
                for values in (
                    segment,
                    history,
                    (cost - min_cost[segment]).round(6),
                    origin,
                )
            )
            for segment_idx, exit_history, relative_cost, entry_history in zip(*states):
                (
                    exits[segment_idx][0][exit_history],
                    exits[segment_idx][1][exit_history],
                ) = (relative_cost, entry_history)
            segment, history, cost, origin = (
                values[~ended] for values in (segment, history, cost, origin)
            )
    return exits


def _viterbi(
    lattice: Lattice,
    model: CharacterModel,
    starts: np.ndarray,
    lengths: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode a batch of segments with fixed entry and exit histories, yielding the best paths' positions and arcs."""
    segment = survivors = np.arange(len(starts))
    history, cost = before, np.zeros(len(starts))
    trellis = []
    for step in range(lengths.max()):
        path, arc, history, cost = _extend_paths(
            lattice, model, starts[segment] + step, history, cost
        )
        segment = segment[path]
        ended = lengths[segment] == step + 1
        trellis.append(
            (
                starts[segment] + step,
                arc,
                survivors[path],
                np.flatnonzero(ended & (history == after[segment])),
            )
        )
        survivors = np.flatnonzero(~ended)
        segment, history, cost = (
            values[survivors] for values in (segment, history, cost)
        )

    best_paths = np.empty(0, np.int64)
    for positions, arcs, backpointers, finished in reversed(trellis):
        best_paths = np.concatenate([best_paths, finished])
        yield positions[best_paths], arcs[best_paths]
        best_paths = backpointers[best_paths]
