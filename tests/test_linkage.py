import itertools
import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_table,
    parametrize_jobs,
    sql_rows,
)
from tillroll.operators.linkage import connected_components, link_similar_spellings


@pytest.mark.parametrize(
    "direct_limit", [1, 25, 1000], ids=["by signature", "mixed", "directly"]
)
@pytest.mark.parametrize("edits", [1, 2])
def test_fuzzy_match_components_match_brute_force(spark, edits, direct_limit):
    rng = random.Random(edits)
    spellings = (
        "".join(rng.choices("ab1:é🙂", k=rng.randrange(3 + 3 * edits)))
        for _ in range(160)
    )
    nodes = {
        str(index): (rng.choice("xy"), spelling)
        for index, spelling in enumerate(spellings)
    }
    nodes_df = spark.createDataFrame(
        [(node, *attrs) for node, attrs in nodes.items()], ["node", "book", "spelling"]
    )

    edges = {
        frozenset(edge)
        for edge in link_similar_spellings(
            nodes_df, ["book"], edits, direct_limit
        ).collect()
    }

    def is_match(left, right):
        return nodes[left][0] == nodes[right][0] and brute_force.within_edit_distance(
            nodes[left][1], nodes[right][1], edits
        )

    components = brute_force.groups_by_all_pairs(
        nodes, lambda *pair: frozenset(pair) in edges
    )
    assert components == brute_force.groups_by_all_pairs(nodes, is_match)
    assert 1 in map(len, components.values()) and all(is_match(*edge) for edge in edges)


def test_edge_count_is_linear_for_clique_of_similar_spellings(spark):
    clique_df = spark.createDataFrame(
        [(f"{n:04}", f"shop {chr(0x4E00 + n)}") for n in range(2000)],
        ["node", "spelling"],
    )

    assert link_similar_spellings(clique_df, [], 1).count() == 1999


@pytest.mark.parametrize("kind", ["unrelated", "misread", "numbered"])
def test_links_long_names_with_bounded_intermediate_rows(spark, written, kind):
    rng = random.Random(0)
    base = rng.choices("abcdefgh", k=500)

    def generate_name(index):
        if kind == "numbered":
            return "".join(base[:250] + list(f"{index * 7919 % 10**6:06}") + base[256:])
        edit_positions = (
            range(500) if kind == "unrelated" else rng.sample(range(500), 3)
        )
        return "".join(
            rng.choice("stuvwxyz") if pos in edit_positions else letter
            for pos, letter in enumerate(base)
        )

    names = [
        spelling
        for index in range(500)
        for name in [generate_name(index)]
        for spelling in (name, name[1:-1])
    ]
    nodes_df = spark.createDataFrame(list(enumerate(names)), ["node", "spelling"])

    edges = {
        frozenset(edge) for edge in link_similar_spellings(nodes_df, [], 2).collect()
    }

    components = brute_force.groups_by_all_pairs(
        range(1000), lambda *pair: frozenset(pair) in edges
    )
    assert all(index + 1 in components[index] for index in range(0, 1000, 2))
    assert sum(intermediate_df.count() for intermediate_df in written) < 100 * len(
        names
    )


def test_long_randomly_ordered_chain_forms_single_component(spark):
    chain = [f"{number:03}" for number in random.Random(0).sample(range(200), 200)]
    edges = [*itertools.pairwise(chain), ("x", "y"), ("y", "x"), ("z", "z")]

    roots = index_by_key(
        connected_components(spark.createDataFrame(edges, "node STRING, other STRING")),
        "node",
        "root",
    )

    assert roots == dict.fromkeys(set(chain) - {"000"}, "000") | {"y": "x"}


@parametrize_jobs("merchant_name_groups")
def test_merchant_groups_match_brute_force(run):
    headers = sql_rows(run.data_dir, "normalize_receipt_headers")
    counts = Counter(brute_force.match_key(row["merchant"]) for row in headers)
    del counts[""]
    groups = brute_force.groups_by_all_pairs(
        counts,
        lambda left, right: min(len(left), len(right)) >= 5
        and brute_force.within_edit_distance(left, right, 1),
    )
    expected = [
        {
            "merchant_key": key,
            "file_count": counts[key],
            "canonical_key": canonical_key,
            "group_size": len(group),
        }
        for key, group in groups.items()
        for canonical_key in [max(sorted(group), key=counts.get)]
    ]

    assert max(map(len, groups.values())) > 2
    assert_same_rows(run.rows, expected)


@parametrize_jobs("duplicate_purchase_groups")
def test_purchase_groups_match_brute_force(run):
    extractions = read_table(
        run.data_dir, "extraction_replies"
    ) + brute_force.text_pdf_extractions(run.data_dir)
    validated_rows = sql_rows(
        run.data_dir, "validate_receipts", extraction_replies=extractions
    )
    book_by_receipt = index_by_key(
        read_table(run.data_dir, "receipt_assignments"), "receipt_id", "book_id"
    )
    receipts = {
        row["receipt_id"]: row | {"book_id": book_by_receipt[row["receipt_id"]]}
        for row in sorted(
            validated_rows, key=lambda row: row["source_path"], reverse=True
        )
        if row["validation_status"] == "ready_for_review"
        and row["receipt_id"] in book_by_receipt
    }

    def is_same_purchase(*pair):
        left, right = map(receipts.get, pair)
        return (
            all(
                left[column] == right[column]
                for column in ("total", "book_id", "currency")
            )
            and abs((left["receipt_date"] - right["receipt_date"]).days) <= 1
            and brute_force.within_edit_distance(
                *(brute_force.match_key(row["merchant"]) for row in (left, right)), 2
            )
        )

    expected = [
        {
            "receipt_id": receipt_id,
            "book_id": book_by_receipt[receipt_id],
            "group_id": min(group),
            "group_size": len(group),
        }
        for receipt_id, group in brute_force.groups_by_all_pairs(
            receipts, is_same_purchase
        ).items()
        if len(group) > 1
    ]

    assert expected
    assert_same_rows(run.rows, expected)
