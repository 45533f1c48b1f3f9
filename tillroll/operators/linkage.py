"""Exact clustering of spellings by edit distance, without all-pairs comparison in large blocks."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.sql import struct
from tillroll.operators.frames import (
    repartition_for_fan_out,
    extend,
    lookup,
    project,
    summarize,
)
from tillroll.sources.scratch import materialize

# A bucket is resolved by direct comparison once at most this many of its members fail to match its hub.
DIRECT_COMPARISON_LIMIT = 16

_IS_ANCHOR = "length(rest) = width"


def link_similar_spellings(
    nodes: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Return edges ``(node, other)`` that connect exactly the nodes that match directly or transitively.

    ``nodes`` has an id ``node``, a ``spelling`` and the ``blocking_keys`` columns. Two nodes match if they share a
    block and the Levenshtein distance between their spellings is at most ``max_edits``.

    A bucket holds the spellings of one length (anchors) and the shorter ones that could match them. Members that
    match the smallest anchor (the hub) are linked to it. If few members are unmatched, each is compared with the rest.
    Otherwise the bucket is refined as in Li et al., "Pass-Join" (2011): a match must contain one of an anchor's
    ``max_edits + 1`` segments unchanged. Each refinement thus yields a few rows per spelling, regardless of length.
    """
    widths = extend(
        nodes,
        width=f"explode(sequence(length(spelling), length(spelling) + {max_edits:d}))",
    )
    bucketed = project(
        widths,
        "node",
        "spelling",
        "width",
        rest="spelling",
        bucket=_bucket_key_expr(*blocking_keys, "width"),
    )
    edges = []
    while True:
        members = materialize(_with_hubs(bucketed, max_edits), "spellings")
        unmatched_counts = summarize(
            members.where("NOT near_hub"), ["bucket", "width"], strangers="count(*)"
        )
        # Once width <= max_edits, all anchors match the hub and the bucket cannot be split further.
        needs_split = f"strangers > {direct_limit:d} AND width > {max_edits:d}"
        edges.append(
            project(members.where("near_hub AND node <> hub"), "node", other="hub")
        )
        edges.append(
            _link_far_from_hub(
                members,
                unmatched_counts.where(f"NOT ({needs_split})").select("bucket"),
                max_edits,
            )
        )
        large_buckets = unmatched_counts.where(needs_split).select("bucket")
        if large_buckets.isEmpty():
            return functools.reduce(DataFrame.union, edges).distinct()
        bucketed = _bucket_by_segment(
            _strip_common_affixes(
                lookup(members, large_buckets, ["bucket"], "left_semi")
            ),
            max_edits,
        )


def _bucket_key_expr(*parts: str) -> str:
    return f"md5(to_json(struct({', '.join(parts)})))"


def _within_edit_distance(left: str, right: str, max_edits: int) -> str:
    return f"levenshtein({left}, {right}, {max_edits:d}) >= 0"


def _with_hubs(bucketed: DataFrame, max_edits: int) -> DataFrame:
    """Add ``hub`` and ``near_hub``, keeping only buckets that have an anchor and more than one node."""
    anchor = f"min(struct(node, spelling)) FILTER (WHERE {_IS_ANCHOR})"
    hubs = summarize(
        bucketed, ["bucket"], hub=f"IF(min(node) < max(node), {anchor}, NULL)"
    ).where("hub IS NOT NULL")
    # Prevent a broadcast join: Spark's size estimates ignore that a spelling appears in several buckets.
    joined = lookup(bucketed, hubs.hint("merge"), ["bucket"], "inner")
    return extend(
        joined,
        near_hub=_within_edit_distance("spelling", "hub.spelling", max_edits),
        hub="hub.node",
    )


def _link_far_from_hub(
    members: DataFrame, buckets: DataFrame, max_edits: int
) -> DataFrame:
    """Link members that do not match the hub by comparing them with the rest of their bucket.

    Members that match the hub are already connected, so a single edge to that group is enough.
    """
    unmatched = lookup(members.where("NOT near_hub"), buckets, ["bucket"], "left_semi")
    candidates = project(
        unmatched, "bucket", stranger="node", theirs="spelling", anchors=_IS_ANCHOR
    )
    is_candidate_pair = f"(near_hub OR node < stranger) AND (anchors OR {_IS_ANCHOR})"
    is_match = f"IF({is_candidate_pair}, {_within_edit_distance('spelling', 'theirs', max_edits)}, false)"
    pairs = extend(
        lookup(members, candidates, ["bucket"], "inner", where=is_match),
        side="IF(near_hub, hub, node)",
    )
    return project(
        summarize(pairs, ["stranger", "side"], other="min(node)"),
        node="stranger",
        other="other",
    )


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``. This preserves edit distances within the bucket."""

    def common_prefix_length(text: str) -> str:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (low, high) -> low <=> high)"
        return f"int(least(array_position(array_append({char_matches}, false), false) - 1, min(length(rest))))"

    prefix_len = common_prefix_length("rest")
    suffix_len = common_prefix_length("reverse(rest)")
    affix_lengths = summarize(
        members,
        ["bucket"],
        head=prefix_len,
        tail=f"least({suffix_len}, min(length(rest)) - {prefix_len})",
    )
    joined = lookup(members, affix_lengths, ["bucket"], "inner")
    return extend(
        joined,
        rest="substr(rest, head + 1, length(rest) - head - tail)",
        width="width - head - tail",
    )


def _bucket_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to a bucket per segment, at every offset that edits before and after the segment allow."""
    segments = extend(
        repartition_for_fan_out(members, "node"),
        part=f"explode(sequence(0, {max_edits:d}))",
    )
    start, end = (
        f"int({part} * width DIV {max_edits + 1:d})" for part in ("part", "(part + 1)")
    )
    with_bounds = extend(segments, start=start, size=f"{end} - {start}")
    with_offsets = extend(
        with_bounds, at="explode(sequence(start - part, start + part))"
    ).where(
        f"at BETWEEN 0 AND length(rest) - size AND abs(length(rest) - width - (at - start)) <= {max_edits:d} - part"
    )
    return project(
        with_offsets,
        "node",
        "spelling",
        width="width - size",
        rest="concat(left(rest, at), substr(rest, at + size + 1))",
        bucket=_bucket_key_expr("bucket", "part", "substr(rest, at + 1, size)"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every linked non-root node. A root is the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), so even long chains take few iterations. Each step is an aggregation and a join, with no adjacency lists.
    """
    links = project(
        edges.where("node <> other"),
        child="greatest(node, other)",
        parent="least(node, other)",
    )
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return project(links, node="child", root="parent")


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each child to the smallest neighbour of its parent."""
    grandparents = summarize(links, ["child"], grandparent="min(parent)")
    joined = lookup(links, grandparents, {"child": "parent"})
    return project(joined, "child", parent="nvl(grandparent, parent)").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each child and its other parents to its smallest parent."""
    joined = lookup(
        links, summarize(links, ["child"], smallest="min(parent)"), ["child"]
    )
    return project(
        joined, child="IF(parent = smallest, child, parent)", parent="smallest"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has one parent and no children, meaning that every parent is a root."""
    roles = f"array({struct(node='child', is_child='true')}, {struct(node='parent', is_child='false')})"
    nodes = summarize(
        project(links, f"inline({roles})"),
        ["node"],
        is_child="bool_or(is_child)",
        links="count(*)",
    )
    return nodes.where("is_child AND links > 1").isEmpty()
