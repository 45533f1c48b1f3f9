"""Near-duplicate detection using SimHash fingerprints and exact radius search with vantage-point trees.

Identical fingerprints are deduplicated first. The top levels of the trees are built from a sample and partition the
distinct fingerprints into overlapping shards. Each shard builds its subtree in a task and returns a spanning forest of
its near-duplicate pairs. Spark then computes the connected components of these edges.

Null texts and texts without words get fingerprint zero and are linked like any other. Texts are not truncated, and tied
SimHash bits are 0. ``near_duplicate_groups`` preserves duplicate rows, and empty input gives empty output. A group's
minimum id is null only if all its ids are null. Only ``doc_id`` and ``text`` are read, so other columns cannot cause
name collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.batches import map_texts
from tillroll.llm.vantage_trees import (
    Tree,
    build_tree,
    route_to_leaves,
    find_component_roots,
)
from tillroll.operators.frames import (
    repartition_for_fan_out,
    extend,
    first_per_key,
    lookup,
    project,
    summarize,
)
from tillroll.operators.linkage import connected_components
from tillroll.sources.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42
MAX_BROADCAST_IDS = 2_000_000

_HASH_BATCH_SIZE = 1 << 16
_MIN_SHARD_ROWS, _SAMPLE_PER_SHARD = 1024, 64
_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the word shingles' XXH64 hashes.

    Whitespace splitting and lowercasing are ASCII-only. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.uint32)
    for i in range(0, len(hashes), _HASH_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[i : i + _HASH_BATCH_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint32)
        )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_rows: int = 8_000_000,
    max_sample: int = 500_000,
) -> DataFrame:
    """Return ``(node, other)`` edges linking the distinct ``fingerprint`` values that are near duplicates.

    The edges give exactly the same connected components as the full set of pairs within ``max_distance``. The tree is
    fitted on at most ``max_sample`` fingerprints, at a sampling rate of at most 1/16; the sample affects shard balance
    but not the result. Skewed shards, such as those holding a large cluster of near duplicates, are split into hash
    buckets, and each pair of buckets is compared in its own task.
    """
    n_rows = fingerprints.count()
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_rows = min(max(2 * n_rows // n_partitions, _MIN_SHARD_ROWS), max_shard_rows)
    tree = _fit_tree(fingerprints, n_rows, shard_rows, max_sample, max_distance)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = list(
                route_to_leaves(tree, batch["fingerprint"].to_numpy().view(np.uint64))
            )
            if leaves:
                shards, bands, members = zip(*leaves)
                sizes = list(map(len, members))
                masks = np.array([band or 0 for band in bands], np.uint64).view(
                    np.int64
                )
                columns = [
                    np.repeat(shards, sizes),
                    np.repeat(masks, sizes),
                    np.concatenate(members).view(np.int64),
                ]
                yield pa.record_batch(columns, ["shard", "band", "fingerprint"])

    def find_edges(tile: pa.Table) -> pa.Table:
        points = np.unique(tile["fingerprint"].to_numpy().view(np.uint64))
        roots = find_component_roots(
            points, tile["band"][0].as_py() % 2**64 or None, max_distance
        )
        is_non_root = points != roots
        return pa.table(
            {
                "node": points[is_non_root].view(np.int64),
                "other": roots[is_non_root].view(np.int64),
            }
        )

    sharded_df = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "shard BIGINT, band BIGINT, fingerprint BIGINT"
    )
    # Safe to broadcast: at most one row per leaf, and the tree size is bounded by the sample size.
    skewed_df = summarize(
        sharded_df, ["shard"], parts=f"ceil(count(*) / {shard_rows})"
    ).where("parts > 2")
    salted_df = extend(
        sharded_df.join(F.broadcast(skewed_df), "shard", "left"),
        part="pmod(xxhash64(fingerprint), parts)",
    )
    other_parts = "array_remove(sequence(0, parts - 1), part)"
    tile_ids = f"transform({other_parts}, partner -> least(part, partner) * parts + greatest(part, partner))"
    tiled_df = project(
        salted_df, "shard", "band", "fingerprint", tile=f"explode_outer({tile_ids})"
    )
    groups = repartition_for_fan_out(tiled_df, "shard", "tile").groupBy("shard", "tile")
    return groups.applyInArrow(find_edges, "node BIGINT, other BIGINT")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and group, identified by ``component_id`` and ``root_fingerprint``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the minimum
    ``doc_id`` in the connected component.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint_column(shingle_words)), "fingerprints"
    )
    distinct_df = materialize(
        summarize(fingerprints, ["fingerprint"], first_id="min(doc_id)"),
        "distinct-fingerprints",
    )
    roots_df = connected_components(link_fingerprints(distinct_df, max_distance))
    nodes_df = extend(
        lookup(distinct_df, roots_df, {"node": "fingerprint"}),
        root_fingerprint="nvl(root, fingerprint)",
    )
    groups_df = summarize(nodes_df, ["root_fingerprint"], component_id="min(first_id)")
    mapping_df = lookup(
        nodes_df.select("fingerprint", "root_fingerprint"),
        groups_df,
        ["root_fingerprint"],
    )
    return lookup(fingerprints, mapping_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "root_fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the minimum id from each group, with all columns unchanged.

    Rows are dropped by id. Null or duplicate ids do not identify a single row, so those rows are fingerprinted again
    and one is selected for each group that still needs a representative.
    """
    groups_df = materialize(
        near_duplicate_groups(docs, shingle_words, max_distance), "duplicate-groups"
    )
    id_flags = summarize(
        groups_df,
        ["doc_id"],
        unclear="count(doc_id) <> 1",
        first="bool_and(doc_id <=> component_id)",
    )
    excluded_ids = materialize(id_flags.where("unclear OR NOT first"), "withheld-ids")
    n_excluded, n_ambiguous = excluded_ids.selectExpr(
        "count(*)", "count_if(unclear)"
    ).first()

    def join_on_doc_id(ids_df: DataFrame, how: str) -> DataFrame:
        hinted_df = ids_df.hint(
            "broadcast" if n_excluded <= MAX_BROADCAST_IDS else "merge"
        )
        return docs.join(hinted_df, docs["doc_id"].eqNullSafe(hinted_df["doc_id"]), how)

    deduped_df = join_on_doc_id(excluded_ids, "left_anti")
    if not n_ambiguous:
        return deduped_df
    join_keys = ["doc_id", "fingerprint"]
    canonical_df = first_per_key(
        groups_df.where("doc_id <=> component_id"),
        ["root_fingerprint"],
        ["fingerprint"],
    )
    ambiguous_df = join_on_doc_id(excluded_ids.where("unclear"), "left_semi")
    fingerprinted_df = ambiguous_df.select(
        "doc_id", _fingerprint_column(shingle_words), F.struct("*").alias("row")
    )
    unique_df = first_per_key(fingerprinted_df, join_keys, ["row.text"])
    resolved_df = unique_df.join(
        canonical_df,
        [unique_df[key].eqNullSafe(canonical_df[key]) for key in join_keys],
        "left_semi",
    )
    return deduped_df.union(resolved_df.select("row.*"))


def _fingerprint_column(shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(compute_fingerprints, _FINGERPRINT_SCHEMA)["fingerprint"].alias(
        "fingerprint"
    )


def _fit_tree(
    fingerprints: DataFrame, n_rows: int, shard_rows: int, max_sample: int, radius: int
) -> Tree:
    if n_rows <= shard_rows:
        return 0
    modulus = max(
        shard_rows // _SAMPLE_PER_SHARD,
        _MIN_SHARD_ROWS // _SAMPLE_PER_SHARD,
        -(-n_rows // max_sample),
    )
    sample_df = (
        fingerprints.where(f"pmod(xxhash64(fingerprint), {modulus}) = 0")
        .select("fingerprint")
        .limit(max_sample)
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64))
    return build_tree(sample, shard_rows / modulus, radius)
