import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_words,
    read_column,
)
from tests.support import collect_rows
from tillroll.llm import jobs
from tillroll.llm.packing import assemble_sequences, pack_documents
from tillroll.llm.packing_plan import enumerate_strategies, plan_packing, solve_repeats
from tillroll.llm.tokenizing import TextEncoder


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_sizes(pieces):
    """Return the sorted token counts of the sequences, asserting that each sequence's pieces are contiguous."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]] and piece["length"] > 0
        sizes[piece["sequence_id"]] += piece["length"]
    return sorted(sizes.values())


TEXT_FRAGMENTS = [
    *"ab1 .,!#\n\téàíя字🙂\xa0\x85\x1c",
    "  ",
    "'s",
    "'ll",
    "...",
    "\N{EM SPACE}",
    "<|endoftext|>",
]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  Words, again."

    encoded = TextEncoder.from_file(path).encode(pa.array([text]))

    assert encoded.to_pylist() == [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    ]


def test_enumerates_all_exact_fit_strategies_of_up_to_three_pieces():
    lengths = [1, 2, 4, 5, 6, 7, 11]

    expected = [
        list(row)
        for row in itertools.combinations_with_replacement([0, *lengths], 3)
        if sum(row) == 12
    ]

    assert enumerate_strategies(np.array(lengths), 12).tolist() == expected


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_satisfy_optimality_conditions(seed):
    histogram = np.append(
        0,
        np.random.default_rng(seed).integers(0, 10**6, 95)
        // np.arange(1, 96) ** (seed % 2),
    )
    strategies = enumerate_strategies(np.arange(1, 96), 96)
    matrix = np.array([np.bincount(row, minlength=96) for row in strategies]).T[1:]

    repeats = solve_repeats(strategies, histogram)

    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() <= 0.25
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 150]), min_size=1, max_size=30),
    st.sampled_from([0, 2, 99]),
)
def test_plan_assigns_every_piece_without_overlap(counts, max_gap):
    histogram = np.array([0, *counts])
    ranks = defaultdict(list)
    position_counts = Counter()

    for slot in plan_packing(histogram, max_gap):
        ranks[slot.length] += range(slot.first, slot.first + slot.count)
        for index in range(slot.count):
            position = (
                slot.position
                + index // slot.run * slot.stride
                + index % slot.run * slot.length
            )
            position_counts.update(range(position, position + slot.length))
            assert max_gap < 99 or position % len(histogram) + slot.length <= len(
                histogram
            )

    assert all(
        sorted(ranks[length]) == list(range(count))
        for length, count in enumerate(histogram)
    )
    assert set(position_counts.values()) <= {1}


def test_edge_cases_and_duplicates_round_trip_through_sequences(spark, ids_of):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, rng.randrange(60))) for _ in range(200)] + [
        "word " * 39
    ] * 150

    pieces = pack_documents(
        edge_case_documents(spark, texts), TextEncoder.from_file(), window=64, max_gap=1
    )

    rows = collect_rows(pieces)
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(pieces, 64, 7))
    }
    unpacked = Counter(
        (row["doc_id"], row["start"] + pos, token)
        for row in rows
        for pos, token in enumerate(
            np.frombuffer(sequences[row["sequence_id"]]["ids"], "<u4")[
                row["offset"] :
            ].tolist()
        )
        if pos < row["length"]
    )
    expected = (
        (doc_id, *token)
        for doc_id, text in edge_case_rows(texts)
        for token in enumerate([*ids_of(text), 0])
    )
    assert unpacked == Counter(expected)
    assert set(sequence_sizes(rows)[1:]) <= {63, 64}


@pytest.mark.parametrize(("words", "stored"), [(3, 4), (4, 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, stored):
    pieces = pack_documents(
        documents(spark, [" word" * words]), TextEncoder.from_file(), window=16
    )

    (sequence,) = collect_rows(assemble_sequences(pieces, 16, pad_id=7))

    assert np.frombuffer(sequence["ids"], "<u4")[words:].tolist() == [0] + [7] * (
        stored - words - 1
    )


def test_job_packs_every_token_once_with_minimal_padding(spark, sample_dir, ids_of):
    pieces = collect_rows(jobs.packed_pieces(spark, sample_dir))

    tokens_by_doc = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in read_column(sample_dir, "documents", "text").items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    sizes = sequence_sizes(pieces)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sizes[-1] == 1024 and sum(sizes) > 0.998 * 1024 * len(sizes)
