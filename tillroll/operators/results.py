"""Parse model results into variants for storage, validate them, and profile their structure to detect schema drift."""

import functools

from pyspark.sql import DataFrame

from tillroll.functions.sql import struct
from tillroll.operators.frames import (
    compute_once,
    extend,
    parse_variant,
    project,
    summarize,
)
from tillroll.sources.scratch import materialize

# Nesting levels traversed per pass. Only results nested more deeply need another pass.
_LEVELS_PER_PASS = 7
_MEMBERS = "MAP<STRING, VARIANT>"
_ELEMENTS = "ARRAY<VARIANT>"


def parse_variant_column(df: DataFrame, column: str) -> DataFrame:
    """Parse a JSON text column into a variant.

    Text that is not a single JSON value becomes null and is preserved in ``invalid_text``.
    """
    parsed = compute_once(df, "_result", parse_variant(column))
    return extend(
        parsed,
        invalid_text=f"IF(_result IS NULL, {column}, NULL)",
        **{column: "_result"},
    ).drop("_result")


def is_successful(result: str, error_field: str) -> str:
    """Return a SQL predicate testing that a variant is an object whose error field is absent or JSON null."""
    error = f"try_variant_get({result}, '$.{error_field}', 'STRING')"
    return f"(try_cast({result} AS STRUCT<{error_field}: VARIANT>) IS NOT NULL AND {error} IS NULL)"


def get_version(result: str) -> str:
    """Return a SQL expression for a result's ``metadata.version`` as a string."""
    return f"try_variant_get({result}, '$.metadata.version', 'STRING')"


def meets_min_version(version: str, min_version: str) -> str:
    """Return a SQL predicate for ``version >= min_version``. Null unless ``version`` is MAJOR.MINOR in digits."""
    major, minor = map(int, min_version.split("."))
    version_parts = f"try_cast(split({version}, '[.]') AS ARRAY<DOUBLE>)"
    return f"IF({version} RLIKE '\\\\A[0-9]+[.][0-9]+\\\\z', {version_parts} >= array({major}D, {minor}D), NULL)"


def profile_results(results: DataFrame) -> DataFrame:
    """Count values, and the results that contain them, by ``stage``, version, JSON path and JSON type.

    Expects the columns ``stage``, ``result`` (a variant) and ``invalid_text``. Each result is traversed within its
    row, so only counts are shuffled.
    """
    version_expr = "try_variant_get(result, '$.metadata.version')"
    pending = project(
        results,
        "stage",
        version=f"IF(schema_of_variant({version_expr}) = 'STRING', string({version_expr}), 'unknown')",
        found="nvl2(result, array(), array(nvl2(invalid_text, 'invalid $', 'missing $')))",
        nodes=f"nvl2(result, array({struct(path="'$'", value='result')}), array())",
    )
    completed = []
    while not completed or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_child_nodes(pending)
        traversed = materialize(extend(pending, done="size(nodes) = 0"), "shapes")
        completed.append(traversed.where("done"))
        pending = traversed.where("NOT done")

    # Prepend each result's distinct (path, kind) entries, so one explode yields both result counts and value counts.
    entries_expr = "concat(array_distinct(found), found)"
    shapes = extend(
        functools.reduce(DataFrame.unionByName, completed),
        distinct="size(array_distinct(found))",
    )
    exploded = project(
        shapes,
        "stage",
        "version",
        "`distinct`",
        f"posexplode({entries_expr}) AS (position, shape)",
    )
    counts = summarize(
        exploded,
        ["stage", "version", "shape"],
        value_count="count_if(position >= `distinct`)",
        result_count="count_if(position < `distinct`)",
    )
    path = "substr(shape, instr(shape, ' ') + 1) AS path"
    kind = "substring_index(shape, ' ', 1) AS kind"
    return project(
        counts, "stage", "version", path, kind, "value_count", "result_count"
    )


def _expand_child_nodes(df: DataFrame) -> DataFrame:
    """Traverse one level: append each node's JSON type and path to ``found``; replace ``nodes`` with their children."""
    casts = {
        "members": f"try_cast(node.value AS {_MEMBERS})",
        "elements": f"try_cast(node.value AS {_ELEMENTS})",
    }
    node = struct(casts, path="node.path", value="node.value")
    with_casts = compute_once(df, "nodes", f"transform(nodes, node -> {node})")
    scalar_cases = "WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number'"
    scalar_kind = f"CASE nvl(schema_of_variant(node.value), 'VOID') {scalar_cases} END"
    kind = f"nvl2(node.members, 'object', nvl2(node.elements, 'array', {scalar_kind}))"
    member = struct(path="concat(node.path, '.', member.key)", value="member.value")
    element = struct(path="concat(node.path, '[]')", value="element")
    children = (
        f"coalesce(transform(map_entries(node.members), member -> {member}),"
        f" transform(node.elements, element -> {element}), array())"
    )
    return extend(
        with_casts,
        found=f"concat(found, transform(nodes, node -> concat({kind}, ' ', node.path)))",
        nodes=f"flatten(transform(nodes, node -> {children}))",
    )
