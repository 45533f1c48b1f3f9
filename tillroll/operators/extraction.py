"""Build extraction envelopes from parsed documents, using regex patterns or stored replies.

A specification's patterns compile to array and regex expressions over each document's elements, so extraction needs
neither a shuffle nor a Python UDF. Values are only extracted, never calculated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.replies import envelope
from tillroll.functions.sql import (
    NULL_STRING,
    identifier,
    let,
    literal,
    matches,
    matching_positions,
    struct,
)
from tillroll.functions.text import strip
from tillroll.operators.documents import HAS_TEXT_LAYER, decode_elements, document
from tillroll.operators.frames import extend, project
from tillroll.operators.ingest import LINEAGE
from tillroll.operators.readers import (
    Reader,
    run_readers_with_fallback,
    prefilter_replies,
)
from tillroll.operators.specification import OTHER, RECEIPT_SPEC, Field, Specification

# Confidence scores indicate how a value was matched; they are not calibrated probabilities.
ONLY_FIT = 0.99
DEFAULTED = 0.90
FIRST_OF_SEVERAL = 0.85

_SECTION_LINES = {"document": "_lines", "body": "_body", "footer": "_footer"}


def _cast_field_expr(field: Field, text_expr: str) -> str:
    match field.type:
        case "number":
            number_expr = f"regexp_replace({text_expr}, {literal(r'[\p{Sc},]')}, '')"
            return f"try_cast({number_expr} AS DECIMAL({field.precision:d},{field.scale:d}))"
        case "date":
            return f"coalesce({', '.join(f'try_to_date({text_expr}, {literal(fmt)})' for fmt in field.formats)})"
        case "enum":
            cases = " ".join(
                f"WHEN {literal(key)} THEN {literal(label)}"
                for key, label in field.spellings.items()
            )
            fallback = literal(OTHER if OTHER in field.labels else None)
            return f"CASE upper({text_expr}) {cases} ELSE nvl2({text_expr}, {fallback}, NULL) END"
        case "string":
            return text_expr
    raise ValueError(
        f"field {field.name!r}: an array cannot stand inside another array"
    )


def _line_field_expr(
    field: Field, line: str, pattern: str, score: str, spec: Specification
) -> str:
    """Build a SQL expression that extracts a response field from a single line."""
    pattern = field.pattern or pattern
    if field.type == "object":
        return struct(
            {
                child.name: _line_field_expr(child, line, pattern, score, spec)
                for child in field.properties
            }
        )
    result_fields = {"value": "found"}
    if spec.confidence:
        result_fields["confidence_score"] = (
            f"nvl2(found, IF(printed = '', {literal(DEFAULTED)}, {score}), NULL)"
        )
    if spec.citations:
        result_fields["citation_ids"] = f"nvl2(found, array({line}.id), array())"
    value_expr = _cast_field_expr(
        field, f"IF(printed = '', {literal(field.default)}, printed)"
    )
    match_expr = f"regexp_extract({line}.text, {literal(pattern)}, {field.group:d})"
    return let("printed", match_expr, let("found", value_expr, struct(result_fields)))


def _document_field_expr(field: Field, spec: Specification) -> str:
    """Build a SQL expression that extracts a response field from the lines of its section."""
    if field.type == "object":
        return struct(
            {
                child.name: _document_field_expr(child, spec)
                for child in field.properties
            }
        )
    pattern = field.line_pattern
    matching_lines = f"filter({_SECTION_LINES[field.section]}, line -> {matches('line.text', pattern)})"
    if field.type == "array":
        item_expr = _line_field_expr(
            field.items, "fit", pattern, literal(ONLY_FIT), spec
        )
        return f"transform({matching_lines}, fit -> {item_expr})"
    score = (
        f"IF(array_size(fits) > 1, {literal(FIRST_OF_SEVERAL)}, {literal(ONLY_FIT)})"
    )
    return let(
        "fits",
        matching_lines,
        _line_field_expr(field, "get(fits, 0)", pattern, score, spec),
    )


def extract_fields(
    documents: DataFrame,
    spec: Specification,
    column: str = "parsed_document",
    *,
    plain_text: bool = False,
) -> DataFrame:
    """Add ``response``, a struct of the specified fields extracted from a column of parsed documents or plain text."""
    document_expr = (
        document(f"array(split({column}, {literal(r'\R')}))") if plain_text else column
    )
    text_expr = strip("element.content") if spec.trim else "element.content"
    with_lines = extend(
        decode_elements(documents, document_expr),
        _lines=f"nvl(transform(elements, element -> {struct(id='element.id', text=text_expr)}), array())",
    )
    with_dividers = extend(
        with_lines,
        _cuts=matching_positions("_lines", "line", matches("line.text", spec.divider)),
    )
    with_sections = extend(
        with_dividers,
        _body="IF(array_size(_cuts) < 2, array(), slice(_lines, _cuts[0] + 1, _cuts[1] - _cuts[0] - 1))",
        _footer="IF(array_size(_cuts) < 2, array(), slice(_lines, _cuts[1] + 1, array_size(_lines)))",
    )
    response_expr = struct(
        {field.name: _document_field_expr(field, spec) for field in spec.fields}
    )
    return extend(with_sections, response=response_expr).drop(
        "elements", "_cuts", *_SECTION_LINES.values()
    )


def _field_value_expr(field: Field, path: str) -> str:
    if field.type == "array":
        return f"transform({path}, entry -> {_field_value_expr(field.items, 'entry')})"
    if field.type == "object":
        exprs = {
            child.name: _field_value_expr(child, f"{path}.{identifier(child.name)}")
            for child in field.properties
        }
        return struct(exprs)
    return f"{path}.value"


def flatten_response_exprs(spec: Specification) -> dict[str, str]:
    """Build SQL expressions that flatten ``response`` to a column per field, plus ``<field>_citation`` per scalar."""
    columns = {}
    for field in spec.fields:
        path = f"response.{identifier(field.name)}"
        columns[field.name] = _field_value_expr(field, path)
        if spec.citations and field.type not in ("array", "object"):
            columns[f"{field.name}_citation"] = f"get({path}.citation_ids, 0)"
    return columns


@dataclass(frozen=True)
class PatternExtractor:
    """Extracts fields with a specification's patterns from the documents matching ``where`` (text PDFs by default)."""

    specification: Specification = RECEIPT_SPEC
    where: str = HAS_TEXT_LAYER
    name: str = "patterns"

    def answer(
        self, parsed: DataFrame, pending: str, documents: DataFrame
    ) -> DataFrame:
        condition = f"{pending} AND ({self.where})"
        extracted = extract_fields(
            parsed, self.specification, f"IF({condition}, parsed_document, NULL)"
        )
        answer_expr = envelope("response", version=self.specification.version)
        return extend(extracted, answer=f"IF({condition}, {answer_expr}, NULL)").drop(
            "response"
        )


@dataclass(frozen=True)
class StoredExtractions:
    """Looks up a hosted extractor's stored reply by source path, unvalidated. A null reply is kept as JSON null."""

    replies: DataFrame
    name: str = "reply"

    def answer(
        self, parsed: DataFrame, pending: str, documents: DataFrame
    ) -> DataFrame:
        replies = prefilter_replies(self.replies, documents, "source_path")
        extractions = project(
            replies, "source_path", answer="nvl(string(extracted_receipt), 'null')"
        )
        return parsed.join(extractions, "source_path", "left")


def extract_receipts(
    parsed: DataFrame, extractors: Sequence[Reader] = (PatternExtractor(),)
) -> DataFrame:
    """Return each document's lineage, ``extractor`` and ``extracted_receipt`` (an error if there is no result)."""
    extracted = run_readers_with_fallback(
        parsed, extractors, parsed, into="extracted_receipt", source="extractor"
    )
    error_expr = envelope(
        NULL_STRING,
        error=f"concat_ws(': ', {literal('no extractor answered')}, parse_error)",
    )
    return project(
        extracted,
        *LINEAGE,
        "extractor",
        extracted_receipt=f"nvl(extracted_receipt, {error_expr})",
    )
