import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    create_df,
    edge_case_rows,
    random_words,
    read_column,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, index_by_key
from tillroll.llm import jobs
from tillroll.llm.near_duplicates import drop_near_duplicates, link_fingerprints
from tillroll.llm.vantage_trees import build_tree, route_to_leaves, find_component_roots
from tillroll.operators.linkage import connected_components


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_strings = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def brute_force_components(points, radius):
    """Return, for each point, the index of the first point in its connected component."""
    points, component_ids = np.array(points, np.uint64), np.arange(len(points))
    for point in points:
        neighbor_components = np.unique(
            component_ids[np.bitwise_count(points ^ point) <= radius]
        )
        if len(neighbor_components) > 1:
            component_ids[np.isin(component_ids, neighbor_components)] = (
                neighbor_components[0]
            )
    return component_ids


def generate_points(radius, chains, crowd):
    """Generate fingerprint chains with steps of about ``radius`` bits, plus a dense cluster of up to ``crowd`` points."""
    rng, points = random.Random(radius), set()

    def flip_bits(point, num_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(chains):
        point = rng.getrandbits(64)
        for _ in range(3):
            points.add(
                point := flip_bits(point, rng.choice([radius, radius, radius + 1]))
            )
    points |= {flip_bits(2**63 + 12345, rng.randint(3, 5)) for _ in range(crowd)}
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("radius", [1, 4, 7])
def test_tree_search_matches_brute_force(radius):
    points = generate_points(radius, chains=2500, crowd=1200)

    assert np.array_equal(
        find_component_roots(points, None, radius),
        points[brute_force_components(points, radius)],
    )


def test_shards_are_small_and_prune_most_pairs():
    points = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)

    sizes = np.array(
        [
            len(members)
            for *_, members in route_to_leaves(build_tree(points[:6400], 64, 4), points)
        ]
    )

    assert (
        sizes.max() < 5000
        and sizes.sum() < 16 * len(points)
        and (sizes**2).sum() < len(points) ** 2 / 7
    )


@pytest.mark.parametrize(
    "max_sample", [10**6, 1], ids=["fitted tree", "no usable sample"]
)
def test_sharding_and_tiling_preserve_connected_components(spark, max_sample):
    points = generate_points(4, chains=1000, crowd=3000)
    signed = np.sort(points.view(np.int64))
    fingerprints = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint BIGINT"
    )

    edges = link_fingerprints(
        fingerprints, 4, max_shard_rows=600, max_sample=max_sample
    )

    roots = signed[brute_force_components(signed.view(np.uint64), 4)]
    expected = {
        node: root
        for node, root in zip(signed.tolist(), roots.tolist())
        if node != root
    }
    assert index_by_key(connected_components(edges), "node", "root") == expected


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *read_column(sample_dir, "documents", "text").values(),
        "A\x0bb É",
        "a b É",
        "a b é",
        "a\xa0b É",
    ]
    rows = edge_case_rows(texts)
    fingerprints = [reference_simhash(text) for _, text in rows]

    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": rows[root_index][0],
        }
        for (doc_id, _), fingerprint, root_index in zip(
            rows, fingerprints, brute_force_components(fingerprints, 4)
        )
    ]

    assert_same_rows(
        jobs.near_duplicate_components(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rng = random.Random(0)
    first, second, third, fourth, fifth = (
        " ".join(random_words(rng, 4000)) for _ in range(5)
    )
    expected = [
        (1, first),
        (2, second),
        (2, third),
        (None, fourth),
        (7, fifth),
        (8, None),
    ]
    duplicates = [
        (1, first),
        (3, f"{first} more"),
        (None, second),
        (None, fourth),
        (7, third),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "documents", duplicates + expected)
    )

    result = drop_near_duplicates(docs)

    assert result.columns == docs.columns
    assert sorted(
        map(tuple, result.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)
