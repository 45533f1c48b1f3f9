"""Classify receipt lines by the field they contain, using the hosted extractor's citations as labels."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from tillroll.functions.sql import (
    first_matching_label,
    literal,
    matches,
    matching_positions,
    struct,
)
from tillroll.operators.documents import decode_elements
from tillroll.operators.frames import compute_once, extend, project
from tillroll.operators.receipts import (
    CURRENCY,
    HEADERS,
    parse_extraction,
    filter_valid_receipts,
    validate_receipts,
)

# The currency appears on the same line as the total, so it has no separate role.
_CITED_HEADERS = tuple(header for header in HEADERS if header != CURRENCY)
ROLES = (*(header.field for header in _CITED_HEADERS), "item", "other")

NUM_FEATURES = 2**15

_ROLE_NAMES = f"array({', '.join(map(literal, ROLES))})"


def _first_word(line: str) -> str:
    return f"lower(regexp_extract({line}.content, {literal(r'\p{L}+')}, 0))"


def _line_shape(line: str) -> str:
    """Build a SQL expression that replaces each run of words with ``a`` and each number with ``9``."""
    words_masked = f"regexp_replace(trim({line}.content), {literal(r'\p{L}(?:[\p{L} ]*\p{L})?')}, 'a')"
    return f"regexp_replace(regexp_replace({words_masked}, {literal(r'\d[\d.,]*')}, '9'), ' +', ' ')"


def document_lines(parsed: DataFrame) -> DataFrame:
    """Return one row per element with ``element_number``, ``element_id`` and document-local features (``clues``)."""
    separators = matching_positions(
        "elements", "element", matches("element.content", r"^\W*-{3}\W*$")
    )
    documents = compute_once(
        decode_elements(parsed).drop("parsed_document"), "rules", separators
    )
    context = struct(
        line="line", above="get(elements, index - 1)", below="get(elements, index + 1)"
    )
    line_struct = struct(element_number="index + 1", around=context)
    lines = project(
        documents,
        "* EXCEPT (elements)",
        f"inline(transform(elements, (line, index) -> {line_struct}))",
    )
    separators_above = "filter(rules, rule -> rule < element_number)"
    annotated = extend(
        lines,
        section=f"least(array_size({separators_above}), 3)",
        offset=f"least(element_number - nvl(array_max({separators_above}), 0), 6)",
        word=_first_word("around.line"),
        shape=_line_shape("around.line"),
    )
    # Mostly feature crosses: a line starting with TOTAL is an item above the second separator but the total below it.
    features = {
        "word": "section, word",
        "shape": "section, shape",
        "form": "word, shape",
        "place": "section, offset",
        "type": "section, around.line.type",
        "word at": "section, offset, word",
        "above": f"section, {_first_word('around.above')}, shape",
        "below": f"section, {_first_word('around.below')}, shape",
    }
    feature_exprs = ", ".join(
        f"concat_ws('|', {literal(name)}, {columns})"
        for name, columns in features.items()
    )
    featurized = extend(
        annotated, element_id="around.line.id", clues=f"array({feature_exprs})"
    )
    return featurized.drop("rules", "around", "section", "offset", "word", "shape")


def role_citations(extractions: DataFrame) -> DataFrame:
    """Return a ``cited`` struct of the element ids cited for each role, for every file that passes validation."""
    citations = {
        header.field: f"{header.decoded}.citation_ids" for header in _CITED_HEADERS
    }
    citations["item"] = "flatten(array_compact(line_items.citation_ids))"
    valid_receipts = filter_valid_receipts(
        validate_receipts(parse_extraction(extractions, citations=True))
    )
    return project(valid_receipts, "source_path", cited=struct(citations))


def labelled_lines(parsed: DataFrame, citations: DataFrame) -> DataFrame:
    """Return ``document_lines`` for files in ``role_citations``, with the first role citing each line as ``label``."""
    label = first_matching_label(
        {role: f"array_contains(cited.{role}, element_id)" for role in ROLES[:-1]},
        otherwise=ROLES[-1],
    )
    return extend(
        document_lines(parsed.join(citations, "source_path")), label=label
    ).drop("cited")


def _with_features(lines: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="clues", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(lines)


def train(lines: DataFrame) -> NaiveBayesModel:
    """Fit a naive Bayes classifier in a single pass over the labelled lines."""
    # Add one featureless row per role, so the model includes classes that are missing from the training data.
    placeholders = project(
        lines.sparkSession.range(1), label=f"explode({_ROLE_NAMES})", clues="array()"
    )
    role_index = f"array_position({_ROLE_NAMES}, label) - 1D"
    examples = extend(
        lines.select("label", "clues").union(placeholders), role=role_index
    )
    # Declare the classes in the column metadata to avoid a second scan to infer them.
    training_df = examples.withMetadata(
        "role", {"ml_attr": {"type": "nominal", "vals": list(ROLES)}}
    )
    return NaiveBayes(labelCol="role", smoothing=0.01).fit(_with_features(training_df))


def predict(model: NaiveBayesModel, lines: DataFrame) -> DataFrame:
    """Add ``predicted_role`` to the output of ``document_lines``."""
    predictions = model.transform(_with_features(lines))
    return project(
        predictions, *lines.columns, predicted_role=f"{_ROLE_NAMES}[int(prediction)]"
    )
