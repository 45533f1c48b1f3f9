"""Tests for benchmark decontamination. The benchmark items in this module are synthetic."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    create_df,
    edge_case_documents,
    edge_case_rows,
    random_words,
    read_column,
)
from tests.support import index_by_key
from tillroll.llm import jobs
from tillroll.llm.decontamination import drop_contaminated, find_leaks, index_benchmark
from tillroll.llm.hamming_index import HammingIndex, SlidingSimHash


@pytest.mark.parametrize("span", [1, 14, 255, 300])
def test_sliding_simhash_matches_brute_force(span):
    features = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    features[400:] = 2**64 - 1

    fingerprints = SlidingSimHash(features, span).fingerprints(span)

    assert len(fingerprints) == 901 - span
    for start in range(0, len(fingerprints), 37):
        window = features[start : start + span].tolist()
        bits = (
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > span
        )
        assert fingerprints[start] == sum(bits)


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(50)] * 2
    queries = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(1500)
    ]

    actual = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )

    pairs = (
        (query, entry) for query in range(len(queries)) for entry in range(len(indexed))
    )
    assert actual == {
        (query, entry)
        for query, entry in pairs
        if (queries[query] ^ indexed[entry]).bit_count() <= radius
    }


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_words": 900}, {"block_words": 400, "pass_words": 900}],
    ids=str,
)
def test_finds_items_of_any_length_at_any_offset(spark, sizes):
    rng = random.Random(0)
    items = [random_words(rng, length) for length in [*range(5, 60), 400]]
    starts = [rng.choice([0, 3, 8185]) for _ in items]
    texts = [
        " ".join(
            [
                *random_words(rng, start),
                ",\n".join(item).upper(),
                *random_words(rng, rng.choice([0, 20])),
            ]
        )
        for item, start in zip(items, starts)
    ]
    index = index_benchmark(
        create_df(spark, "benchmark", enumerate(map(" ".join, items))), **sizes
    )

    leaks = index_by_key(find_leaks(documents(spark, texts), index), "doc_id", "leaks")

    assert leaks == {
        i: [{"item_id": i, "start_word": start, "similarity": 1}]
        for i, start in enumerate(starts)
    }


def test_flags_edited_item_but_not_shared_preamble_or_half_items(spark):
    rng = random.Random(1)
    preamble = random_words(rng, 50)
    passage = random_words(rng, 80)
    items = [passage, *(preamble + random_words(rng, 6) for _ in range(30))]
    texts = [
        [*passage[:70], "changed", *passage[71:]],
        passage[:40],
        passage[40:],
        preamble + random_words(rng, 6),
        items[5],
    ]
    index = index_benchmark(
        create_df(spark, "benchmark", enumerate(map(" ".join, items)))
    )

    leaks = index_by_key(
        find_leaks(documents(spark, map(" ".join, texts)), index), "doc_id", "leaks"
    )

    assert {
        doc_id: [leak["item_id"] for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
        if doc_leaks
    } == {0: [0], 4: [5]}
    assert leaks[0][0]["similarity"] == pytest.approx(71 / 76)


@pytest.mark.parametrize("margin", [0, 30], ids=["standing alone", "within a text"])
def test_recall_of_edited_and_truncated_items_against_brute_force(spark, margin):
    def build_shingles(words):
        return set(zip(*(words[start:] for start in range(5))))

    rng = random.Random(2)
    items = [random_words(rng, rng.randint(15, 90)) for _ in range(150)]
    texts = []
    for item in items:
        edit_pos, trim = rng.randrange(len(item)), len(item) // 8
        edited = [
            [*item[:edit_pos], *replacement, *item[edit_pos + 1 :]]
            for replacement in ([], ["changed"], ["added", item[edit_pos]])
        ]
        texts += [
            random_words(rng, margin) + words + random_words(rng, margin)
            for words in (*edited, item[trim:], item[:-trim])
        ]
    index = index_benchmark(
        create_df(spark, "benchmark", enumerate(map(" ".join, items)))
    )

    leaks = index_by_key(
        find_leaks(documents(spark, map(" ".join, texts)), index), "doc_id", "leaks"
    )

    pairs = itertools.product(
        enumerate(map(build_shingles, texts)), enumerate(map(build_shingles, items))
    )
    expected = {
        (doc_id, item_id)
        for (doc_id, doc_shingles), (item_id, item_shingles) in pairs
        if 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    }
    actual = {(doc_id, leak["item_id"]) for doc_id in leaks for leak in leaks[doc_id]}
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 500


@pytest.mark.parametrize("margin", [0, 30], ids=["standing alone", "within a text"])
def test_finds_truncated_items_only_at_or_above_threshold(spark, margin):
    rng = random.Random(3)
    lengths = [*range(9, 91), *[15, 20, 26, 34, 45, 59] * 10]
    items = [[f"w{rng.getrandbits(40)}" for _ in range(length)] for length in lengths]
    texts = []
    expected = set()
    for item_id, item in enumerate(items):
        max_trim = (len(item) - 4) // 5
        for trim in (max_trim, max_trim + 1):
            for start in (0, trim // 2, trim):
                expected |= {(len(texts), item_id)} if trim == max_trim else set()
                texts.append(
                    random_words(rng, margin)
                    + item[start : len(item) - trim + start]
                    + random_words(rng, margin)
                )
    index = index_benchmark(
        create_df(spark, "benchmark", enumerate(map(" ".join, items)))
    )

    leaks = index_by_key(
        find_leaks(documents(spark, map(" ".join, texts)), index), "doc_id", "leaks"
    )

    actual = {(doc_id, leak["item_id"]) for doc_id in leaks for leak in leaks[doc_id]}
    assert len(actual) == len(expected) and actual == expected


def test_finds_item_without_shared_preamble(spark):
    rng = random.Random(4)
    preamble = random_words(rng, 30)
    questions = [random_words(rng, 40) for _ in range(200)]
    index = index_benchmark(
        create_df(
            spark,
            "benchmark",
            enumerate(" ".join(preamble + question) for question in questions),
        )
    )
    texts = [
        " ".join(random_words(rng, 30) + question + random_words(rng, 30))
        for question in questions[:20]
    ]

    leaks = index_by_key(find_leaks(documents(spark, texts), index), "doc_id", "leaks")

    assert {
        doc_id: [leak["item_id"] for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    } == {i: [i] for i in range(20)}


@pytest.mark.parametrize(
    "pass_words", [1000, 5], ids=["one pass", "more passes than items"]
)
def test_handles_edge_case_items_and_rows(spark, pass_words):
    item = "what is the capital of the moon"
    benchmark = create_df(
        spark,
        "benchmark",
        [(0, None), (1, ""), (2, "word"), (3, item), (3, item), (None, item)],
    )
    docs = edge_case_documents(spark, [item])
    index = index_benchmark(benchmark, pass_words=pass_words)

    (leaks,) = (
        find_leaks(docs, index)
        .where("size(leaks) > 0")
        .select("leaks.item_id")
        .collect()
    )

    assert leaks.item_id == [None, 3]
    clean_rows = drop_contaminated(docs, index).select("doc_id", "text").collect()
    assert Counter(map(tuple, clean_rows)) == Counter(edge_case_rows())


def test_job_flags_contaminated_documents(spark, sample_dir):
    def read_normalized_texts(table_name):
        texts = read_column(sample_dir, table_name, "text")
        return {
            key: f" {' '.join(re.findall(r'\w+', text.lower()))} "
            for key, text in texts.items()
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }

    assert any(expected.values())
    assert (
        index_by_key(jobs.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
