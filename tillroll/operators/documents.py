"""Parse file bytes into documents: ``{metadata: {version}, error_status, elements: [{id, page, type, content}]}``.

There is one element per printed line. A file that no parser can read produces a document with an error status.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sql import NULL_STRING, literal, struct, to_json
from tillroll.operators.frames import KeySet, decode_json, extend, project
from tillroll.operators.ingest import LINEAGE
from tillroll.operators.readers import (
    Reader,
    run_readers_with_fallback,
    prefilter_replies,
)
from tillroll.sources.pdf_text import UnsupportedPdf, read_pages
from tillroll.sources.scratch import materialize

DOCUMENT_VERSION = "2.0"
NO_PAGES = "CAST(array() AS ARRAY<ARRAY<STRING>>)"

TEXT_LAYER, NO_ORIGIN = "text_layer", "none"
HAS_TEXT_LAYER = f"origin = '{TEXT_LAYER}'"


def document(pages: str, error: str = NULL_STRING) -> str:
    """Build a SQL expression for a parsed document as JSON, given an array of pages, each an array of lines."""
    line_with_page = struct(page="page", text="line")
    lines_expr = f"flatten(transform({pages}, (lines, page) -> transform(lines, line -> {line_with_page})))"
    element_expr = struct(
        id="id", page="line.page + 1", type="'text'", content="line.text"
    )
    document_expr = struct(
        metadata=struct(version=literal(DOCUMENT_VERSION)),
        error_status=error,
        elements=f"transform({lines_expr}, (line, id) -> {element_expr})",
    )
    return to_json(document_expr, keep_nulls=True)


def decode_elements(
    documents: DataFrame, json_expr: str = "parsed_document"
) -> DataFrame:
    """Add ``elements``, which is null unless the document is valid JSON with an ``elements`` array."""
    fields_ddl = (
        "elements: ARRAY<STRUCT<id: INT, page: INT, type: STRING, content: STRING>>"
    )
    return extend(
        decode_json(documents, "elements", json_expr, fields_ddl),
        elements="elements.elements",
    )


def _extract_text_layer(content: bytes) -> dict:
    try:
        return {"pages": read_pages(content)}
    except UnsupportedPdf as exc:
        return {"complaint": str(exc)}


def _extract_text_layers(contents: pa.Array) -> pa.Array:
    layers = [
        _extract_text_layer(content.as_py()) if content.is_valid else {}
        for content in contents
    ]
    return pa.array(
        layers,
        pa.struct({"pages": pa.list_(pa.list_(pa.string())), "complaint": pa.string()}),
    )


def _with_text_layer(files: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``_layer``, whose pages are null unless the file is a text PDF. Non-PDF content never leaves the JVM."""
    pdf_content = F.expr(
        f"IF({condition} AND startswith(content, CAST('%PDF-' AS BINARY)), content, NULL)"
    )
    text_layer_udf = F.arrow_udf(
        _extract_text_layers, "STRUCT<pages: ARRAY<ARRAY<STRING>>, complaint: STRING>"
    )
    return files.withColumn("_layer", text_layer_udf(pdf_content))


def filter_without_text_layer(files: DataFrame) -> DataFrame:
    """Return the files that have no readable text layer and therefore need OCR."""
    return _with_text_layer(files).where("_layer.pages IS NULL").drop("_layer")


@dataclass(frozen=True)
class TextLayerParser:
    """Parses PDFs that have a text layer, regardless of file name. Records why a PDF was skipped in ``complaint``."""

    name: str = TEXT_LAYER
    repeatable = True

    def answer(self, files: DataFrame, pending: str, bronze: DataFrame) -> DataFrame:
        answer_expr = f"IF(_layer.pages IS NULL, NULL, {document('_layer.pages')})"
        return extend(
            _with_text_layer(files, pending),
            answer=answer_expr,
            complaint="_layer.complaint",
        ).drop("_layer")


@dataclass(frozen=True)
class StoredReplyParser:
    """Looks up a hosted parser's stored reply by source path and uses it if it is a valid JSON object."""

    replies: DataFrame
    name: str = "reply"
    reads_bytes = False
    keys_only = True

    def answer(self, files: DataFrame, pending: str, bronze: DataFrame) -> DataFrame:
        readable = surface_parse_errors(
            prefilter_replies(self.replies, bronze, "source_path")
        ).where("readable")
        return files.join(
            project(readable, "source_path", answer="string(parsed_document)"),
            "source_path",
            "left",
        )


def surface_parse_errors(
    documents: DataFrame, *, count_elements: bool = False
) -> DataFrame:
    """Add ``readable``, ``parser_version``, ``parse_error`` as a string, and optionally ``element_count``."""
    fields_ddl = "metadata: STRUCT<version: STRING>, error_status: VARIANT"
    columns = {
        "readable": "_document IS NOT NULL",
        "parser_version": "_document.metadata.version",
        "parse_error": "try_variant_get(_document.error_status, '$', 'STRING')",
    }
    if count_elements:
        fields_ddl += ", elements: ARRAY<STRUCT<id: INT>>"
        columns["element_count"] = "array_size(_document.elements)"
    return extend(
        decode_json(documents, "_document", "parsed_document", fields_ddl), **columns
    ).drop("_document")


def _group_parsers(parsers: Sequence[Reader]) -> list[list[Reader]]:
    """Split the parsers into consecutive groups in which only the first parser may read file bytes."""
    groups = [[]]
    for parser in parsers:
        if groups[-1] and getattr(parser, "reads_bytes", True):
            groups.append([])
        groups[-1].append(parser)
    return groups


def parse_documents(
    bronze: DataFrame, parsers: Sequence[Reader] = (TextLayerParser(),)
) -> DataFrame:
    """Return one row per file, without its bytes: lineage, ``origin``, ``parsed_document`` and ``parse_error``."""
    documents = surface_parse_errors(run_parsers(bronze, parsers))
    return project(documents, *LINEAGE, "origin", "parsed_document", "parse_error")


def run_parsers(
    bronze: DataFrame, parsers: Sequence[Reader], paths: DataFrame | None = None
) -> DataFrame:
    """Return each file's lineage, ``origin`` and ``parsed_document`` string from the first parser with a result.

    File bytes are never passed between parsers. Before another parser needs them, the intermediate results are
    materialized and the bytes of the unparsed files are re-read. ``paths`` is a cheap-to-read superset of the file
    paths, used to filter stored replies without another scan of ``bronze``.
    """

    def run_group(
        files: DataFrame, group: Sequence[Reader], keys: DataFrame | None
    ) -> DataFrame:
        inputs = extend(files, complaint=NULL_STRING)
        parsed = run_readers_with_fallback(
            inputs, group, files, into="parsed_document", source="origin", keys=keys
        )
        return project(parsed, *LINEAGE, "origin", "parsed_document", "complaint")

    first_group, *fallback_groups = _group_parsers(parsers)
    results = [run_group(bronze, first_group, paths)]
    for group in fallback_groups:
        previous = materialize(results.pop(), "parsed")
        unparsed = KeySet.of(previous.where("origin IS NULL").select("source_path"))
        results += [
            previous.where("origin IS NOT NULL"),
            run_group(unparsed.select(bronze), group, unparsed.keys),
        ]

    error_expr = document(
        NO_PAGES, error="concat_ws(': ', 'no parser could read this file', complaint)"
    )
    combined = functools.reduce(DataFrame.union, results)
    return extend(
        combined,
        parsed_document=f"nvl(parsed_document, {error_expr})",
        origin=f"nvl(origin, '{NO_ORIGIN}')",
    )
