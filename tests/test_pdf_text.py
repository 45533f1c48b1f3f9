"""Tests for the PDF text layer reader, using synthetic PDFs, some deliberately corrupted."""

import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    index_by_key,
    file_row,
    create_df,
    pdf,
    pdf_from_streams,
    receipt_lines,
)
from tillroll.operators.documents import parse_documents
from tillroll.operators.ingest import build_bronze_rows
from tillroll.sources import pdf_text
from tillroll.sources.pdf_text import read_pages

RECEIPT = pdf(receipt_lines(), deflate=True)


@settings(database=None)
@given(
    st.lists(st.text(st.characters(codec="cp1252")), min_size=1, max_size=20),
    st.booleans(),
)
def test_lines_round_trip_in_page_order(lines, deflate):
    assert read_pages(pdf(lines, 3, deflate)) == [
        lines[start : start + 3] for start in range(0, len(lines), 3)
    ]


@pytest.mark.parametrize(
    ("stream", "lines"),
    [
        (rb"(a \(b\) \\ \t\2001\61) Tj", ["a (b) \\ \t€11"]),
        (
            b"(nested (brackets)) Tj (con\\\ntinued)'",
            ["nested (brackets)", "continued"],
        ),
        (b"[(TO) -20 (TAL)] TJ <48 69 7> Tj", ["TOTAL", "Hip"]),
        (b"% (comment) Tj\n/Span <</Alt (hidden)>> BDC (100%) Tj", ["100%"]),
        (b"(endstream endobj 9 0 obj) Tj () Tj", ["endstream endobj 9 0 obj", ""]),
    ],
)
def test_parses_text_operators_at_any_chunk_size(monkeypatch, stream, lines):
    assert read_pages(pdf_from_streams(stream)) == [lines]
    for chunk_size in range(1, 12):
        monkeypatch.setattr(pdf_text, "CHUNK_BYTES", chunk_size)
        assert read_pages(pdf_from_streams(stream, deflate=True)) == [lines]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"<html>%PDF- (text) Tj %%EOF</html>",
        RECEIPT[:-7],
        RECEIPT.replace(b"x\x9c", b"xx"),
        pdf_from_streams(b"q /Im1 Do Q"),
        pdf_from_streams(b"(never closed Tj"),
        RECEIPT.replace(b"/Kids[3 0 R 5 0 R]", b"/Kids[2 0 R]"),
    ],
    ids=[
        "empty",
        "web page",
        "cut off",
        "bad deflate",
        "scan",
        "open string",
        "circular pages",
    ],
)
def test_returns_none_without_readable_text_layer(content):
    assert read_pages(content) is None


def test_large_page_is_fully_read_with_bounded_memory():
    large_pdf = pdf_from_streams(
        b"(first) Tj" + b" " * (30 * pdf_text.CHUNK_BYTES) + b"(last) Tj", deflate=True
    )
    tracemalloc.start()

    pages, (_, peak_bytes) = read_pages(large_pdf), tracemalloc.get_traced_memory()

    tracemalloc.stop()
    assert pages == [["first", "last"]] and peak_bytes < 6 * pdf_text.CHUNK_BYTES


def test_corrupt_page_loses_only_text_after_corruption():
    assert read_pages(pdf_from_streams(b"(sound) Tj", b"(half) Tj (never closed")) == [
        ["sound"],
        ["half"],
    ]
    assert read_pages(
        pdf_from_streams(b"(a) Tj", b"(b) Tj", deflate=True).replace(b"x\x9c", b"xx", 1)
    ) == [["a"], []]


def test_contents_can_reference_array_of_streams():
    extra_objects = b"9 0 obj [4 0 R 8 0 R] endobj 8 0 obj <<>> stream\n(two) Tj endstream endobj trailer"

    content = (
        pdf_from_streams(b"(one) Tj")
        .replace(b"/Contents 4", b"/Contents 9")
        .replace(b"trailer", extra_objects)
    )

    assert read_pages(content) == [["one", "two"]]


def test_parse_error_names_unsupported_pdf_feature(spark):
    contents = {
        "a.pdf": RECEIPT.replace(
            b"/Filter/FlateDecode", b"/Filter[/ASCII85Decode/FlateDecode]"
        ),
        "b.pdf": pdf_from_streams(b"/Fm1 Do").replace(
            b"trailer", b"9 0 obj <</Subtype/Form>> endobj trailer"
        ),
    }
    bronze_df = build_bronze_rows(
        create_df(
            spark, "receipt_files", [file_row(*entry) for entry in contents.items()]
        )
    )

    assert index_by_key(parse_documents(bronze_df), "source_path", "parse_error") == {
        "a.pdf": "no parser could read this file: pages encoded by ASCII85Decode are not read",
        "b.pdf": "no parser could read this file: text in form XObjects is not read",
    }


@settings(database=None)
@given(st.integers(0, len(RECEIPT)), st.integers(0, 40), st.binary(max_size=8))
def test_corrupt_input_never_raises(offset, removed_count, inserted_bytes):
    for valid_pdf in (RECEIPT, pdf(receipt_lines())):
        read_pages(
            valid_pdf[:offset] + inserted_bytes + valid_pdf[offset + removed_count :]
        )
