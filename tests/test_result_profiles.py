"""Tests for profiling stored model results. The edge-case results are synthetic."""

from collections import Counter

from tests import brute_force
from tests.plain_rereads import get_reply_version
from tests.support import (
    index_by_key,
    parser_row,
    read_table,
    parametrize_jobs,
    write_tables,
)
from tillroll.jobs.quality import profile_model_results
from tillroll.sources.stored import StoredTable


def iter_json_shapes(value, path="$"):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_json_shapes(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_shapes(element, f"{path}[]")


def reference_profile(data_dir):
    stages = {
        "parse": ("parser_replies", "source_path", "parsed_document"),
        "extract": ("extraction_replies", "source_path", "extracted_receipt"),
        "recommend": ("recommendation_replies", "reply_id", "account_recommendation"),
    }
    value_counts, result_counts = Counter(), Counter()
    for stage, (table, key, column) in stages.items():
        for text in {
            row[key]: row[column] for row in read_table(data_dir, table)
        }.values():
            try:
                shapes = list(iter_json_shapes(brute_force.parse_strict_json(text)))
            except ValueError:
                shapes = [("$", "missing" if text is None else "invalid")]
            version = (
                get_reply_version(text)
                if isinstance(get_reply_version(text), str)
                else "unknown"
            )
            value_counts.update((stage, version, *shape) for shape in shapes)
            result_counts.update((stage, version, *shape) for shape in set(shapes))
    return sorted(
        (*key, count, result_counts[key]) for key, count in value_counts.items()
    )


@parametrize_jobs("profile_model_results")
def test_result_profile_matches_reference(run):
    assert sorted(tuple(row.values()) for row in run.rows) == reference_profile(
        run.data_dir
    )


def test_deeply_nested_and_edge_case_json_is_fully_profiled(spark, tmp_path):
    payloads = [
        "[" * 17 + "null,1e3" + "]" * 17,
        '{"a.b":1,"a":{"b":2},"":{"x y":"1"}}',
        '{"a":1,"a":2}',
        '"hi"',
        "true",
    ]
    documents = [
        parser_row(str(i), []) | {"parsed_document": payload}
        for i, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, parser_replies=documents)

    assert sorted(
        profile_model_results(spark, data_dir, data_dir).collect()
    ) == reference_profile(data_dir)
    invalid_df = (
        StoredTable(spark, f"{data_dir}/parse_results")
        .read()
        .where("parsed_document IS NULL")
    )
    assert index_by_key(invalid_df, "source_path", "invalid_text") == {"2": payloads[2]}
