import json
from datetime import date
from decimal import Decimal

import pytest

from tests import brute_force
from tests.awkward import JSON_SUFFIXES
from tests.support import (
    SEPARATOR_LINE,
    assert_same_rows,
    index_by_key,
    extraction,
    extraction_row,
    file_row,
    create_df,
    parser_row,
    pdf,
    receipt_lines,
    read_table,
    compute_receipt_id,
    collect_rows,
    parametrize_jobs,
    sql_rows,
    write_tables,
)
from tillroll.jobs import documents as jobs
from tillroll.jobs.quality import cross_check_extractions
from tillroll.operators.documents import parse_documents, surface_parse_errors
from tillroll.operators.extraction import (
    extract_fields,
    extract_receipts,
    flatten_response_exprs,
)
from tillroll.operators.frames import extend, parse_variant, project
from tillroll.operators.ingest import build_bronze_rows
from tillroll.operators.receipts import IS_READY, validate_receipts
from tillroll.operators.specification import Specification
from tillroll.sources.stored import StoredTable


@parametrize_jobs("parse_receipt_documents")
def test_parses_accepted_files_from_text_layer_or_parser_reply(run):
    replies = index_by_key(
        read_table(run.data_dir, "parser_replies"), "source_path", "parsed_document"
    )
    parse_results = index_by_key(
        sql_rows(run.data_dir, "surface_parse_errors"), "source_path"
    )
    expected = []
    for file in brute_force.accepted_files(run.data_dir):
        path = file["file_path"]
        lines = brute_force.extract_pdf_lines(file["content"])
        origin, failed = ("text_layer", False) if lines else ("none", True)
        if not lines and path in parse_results and parse_results[path]["readable"]:
            elements = (
                json.loads(replies[path])["elements"]
                if parse_results[path]["element_count"]
                else []
            )
            lines = [
                element["content"] if isinstance(element, dict) else None
                for element in elements
            ]
            origin = "reply"
            failed = parse_results[path]["parse_error"] is not None
        outcome = {"origin": origin, "lines": lines, "failed": failed}
        expected.append(
            {
                "source_path": path,
                "receipt_id": compute_receipt_id(file["content"]),
                **outcome,
            }
        )

    assert_same_rows(run.rows, expected, ignoring=["parse_error"])
    assert all((row["parse_error"] is not None) == row["failed"] for row in run.rows)


def test_fallback_parser_handles_only_unparsed_files(spark, datasets):
    class CatchAllParser:
        name = "catch-all"

        def answer(self, files, pending, *tables):
            return extend(files, answer="""'{"elements":[{"content":"seen"}]}'""")

    default_origins, fallback_origins = (
        index_by_key(
            jobs.parse_receipt_documents(
                spark, datasets["awkward"], further_parsers=parsers
            ),
            "source_path",
            "origin",
        )
        for parsers in ((), (CatchAllParser(),))
    )

    assert (
        fallback_origins
        == {
            path: origin.replace("none", "catch-all")
            for path, origin in default_origins.items()
        }
        != default_origins
    )


@parametrize_jobs("extract_receipt_fields")
def test_extracts_fields_with_citations_from_text_pdfs(spark, run):
    assert_same_rows(run.rows, brute_force.text_pdf_fields(run.data_dir))

    contents = index_by_key(
        read_table(run.data_dir, "receipt_files"), "file_path", "content"
    )
    for row in collect_rows(
        StoredTable(spark, f"{run.output_dir}/extracted_receipts").read()
    ):
        reply = json.loads(row["extracted_receipt"])
        lines = brute_force.extract_pdf_lines(contents[row["source_path"]])
        assert (
            reply["metadata"] == {"version": "2.1"} and reply["error_message"] is None
        )
        response = reply["response"]
        descriptions = [item["description"] for item in response["line_items"]]
        for field in [response["merchant"], response["payment_method"], *descriptions]:
            if field["value"] is None:
                assert field == {
                    "value": None,
                    "confidence_score": None,
                    "citation_ids": [],
                }
            else:
                assert (
                    field["confidence_score"] >= 0.8
                    and field["value"] in lines[field["citation_ids"][0]]
                )


def test_parses_total_line_formats(spark):
    expected = {
        "TOTAL DUE  €11.00": ("EUR", "11.00"),
        "TOTAL DUE  $11.00": (None, "11.00"),
        "TOTAL DUE  11.00": (None, "11.00"),
        "TOTAL€11.00": ("EUR", "11.00"),
        "TOTAL USD......11.00": ("USD", "11.00"),
        "TOTAL CAD $1,100.00": ("CAD", "1100.00"),
        "TOTAL NZD $11.00": ("OTHER", "11.00"),
        "Total: -£.50": ("GBP", "-0.50"),
        "TOTAL-----11": (None, "11.00"),
        "TOTAL  1O.00": (None, "None"),
        "TOTAL  7,10": (None, "None"),
    }
    files = [
        file_row(
            f"{line}.pdf",
            pdf(["Inn", SEPARATOR_LINE, "GUM  .50", SEPARATOR_LINE, line]),
        )
        for line in expected
    ]

    extracted_df = extract_receipts(
        parse_documents(build_bronze_rows(create_df(spark, "receipt_files", files)))
    )

    receipts = (
        validate_receipts(extracted_df)
        .select("source_path", "currency", "total", "line_items")
        .collect()
    )
    assert {
        row.source_path[:-4]: (row.currency, str(row.total)) for row in receipts
    } == expected
    assert [(item.description, item.line_total) for item in receipts[0].line_items] == [
        ("GUM", Decimal("0.50"))
    ]


def test_rejects_json_with_trailing_non_whitespace(spark):
    rows = [
        extraction_row(suffix, extraction() + suffix)
        for suffix in [*JSON_SUFFIXES, " "]
    ]
    replies_df = create_df(spark, "extraction_replies", rows)

    validated_df = extend(
        validate_receipts(replies_df), parsed_document="extracted_receipt"
    )
    result_df = project(
        surface_parse_errors(validated_df),
        "source_path",
        valid=f"array({IS_READY}, readable, {parse_variant('extracted_receipt')} IS NOT NULL)",
    )

    assert index_by_key(result_df, "source_path", "valid") == dict.fromkeys(
        JSON_SUFFIXES, [False] * 3
    ) | {" ": [True] * 3}


def test_cross_check_reports_missing_and_mismatched_fields(spark, tmp_path):
    replies = {
        "agrees": extraction(merchant=" CORNER  grocer"),
        "misread": extraction(
            merchant="Corner Gr0cer", total=71, transaction_date=None
        ),
        "torn": extraction(),
    }
    documents = [
        parser_row(path, receipt_lines()[: 2 if path == "torn" else None])
        for path in replies
    ]
    extractions = [extraction_row(*entry) for entry in replies.items()]
    data_dir = write_tables(
        tmp_path, parser_replies=documents, extraction_replies=extractions
    )

    discrepancies = (
        cross_check_extractions(spark, data_dir).drop("receipt_id").collect()
    )

    assert sorted(discrepancies) == [
        ("misread", "merchant", "Corner Gr0cer", "Corner Grocer", "differs"),
        ("misread", "total", "71.00", "11.00", "differs"),
        ("misread", "transaction_date", None, "2026-09-01", "missed"),
    ]


def test_extracts_fields_with_custom_specification(spark):
    count_field = {"type": "number", "group": 2, "scale": 0, "default": "1"}
    part_field = {
        "type": "object",
        "properties": {"name": {"type": "string"}, "count": count_field},
    }
    specification = Specification.from_mapping(
        {
            "order_number": {"type": "string"},
            "due": {"type": "date", "formats": ["d MMM yyyy"]},
            "speed": {
                "type": "enum",
                "labels": ["Normal", "Express"],
                "aliases": {"asap": "Express"},
            },
            "sender's `note`": {
                "type": "object",
                "properties": {"fee": {"type": "number"}, "tip": {"type": "number"}},
            },
            "parts": {
                "type": "array",
                "pattern": r"^\* (\w+)(?: x(\d+))?",
                "items": part_field,
            },
        }
    )
    text = "Order number: A-17\r\n  Due: 3 Feb 2026\nSpeed: ASAP\nFee £1,200.50\n* bolt x12\n* nut\nOrder number: B-2"

    extracted_df = extract_fields(
        spark.createDataFrame([(text,)], "note STRING"),
        specification,
        "note",
        plain_text=True,
    )

    assert collect_rows(
        project(extracted_df, **flatten_response_exprs(specification))
    ) == [
        {
            "order_number": "A-17",
            "order_number_citation": 0,
            "due": date(2026, 2, 3),
            "due_citation": 1,
            "speed": "Express",
            "speed_citation": 2,
            "sender's `note`": {"fee": Decimal("1200.50"), "tip": None},
            "parts": [{"name": "bolt", "count": 12}, {"name": "nut", "count": 1}],
        }
    ]


def test_specification_cannot_trigger_variable_substitution(spark):
    note_df = spark.sql("SELECT 'Room' AS note")
    specification = Specification.from_mapping({"room": {"default": "${env:PATH}"}})

    assert (
        extract_fields(note_df, specification, "note", plain_text=True)
        .first()
        .response.room.value
        == "${env:PATH}"
    )
    with pytest.raises(ValueError, match="cannot be used"):
        flatten_response_exprs(Specification.from_mapping({"${env:PATH}": {}}))


def test_confidence_scores_and_citations_can_be_disabled(spark):
    specification = Specification.from_mapping(
        {"room": {"type": "string"}}, citations=False, confidence=False
    )

    extracted_df = extract_fields(
        spark.sql("SELECT 'Room 12' AS note"), specification, "note", plain_text=True
    )

    assert extracted_df.first().response.asDict(recursive=True) == {
        "room": {"value": "12"}
    }


@pytest.mark.parametrize(
    "settings",
    [{"type": "money"}, {"type": "enum"}, {"type": "array"}, {"section": "margin"}],
)
def test_invalid_specification_raises_with_field_name(settings):
    with pytest.raises(ValueError, match="'tip'"):
        Specification.from_mapping({"tip": settings})
