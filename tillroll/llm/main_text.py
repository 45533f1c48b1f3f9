"""Main text extraction from web pages by maximum subsequence segmentation, based on Pasternack and Roth (2009).

The model learns from labelled pages the probability that each kind of tag and text belongs to the article. Words are
scored by that probability (positive) and tags by its logarithm (negative). A single linear scan then finds the token
span with the highest total. Boilerplate within that span, such as an advert between two paragraphs, is removed.
Tags inside an article element are down-weighted so that a table or an inset does not end the span.

Null, empty and boilerplate-only pages produce an empty string. Pages are not truncated and rows are processed
independently, so duplicate rows and rows with null ids are preserved, and empty input gives empty output. Ties go to
the first span. Without labelled pages, the model falls back to its priors. All columns except ``text`` pass through.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.sql import literal
from tillroll.llm.batches import slices, sanitize_text, with_fields
from tillroll.llm.html_tokens import (
    BLOCK_TAGS,
    CONTENT_TAGS,
    LINK,
    TEXT,
    Feature,
    Token,
    tokenize,
)
from tillroll.operators.frames import extend, summarize

# Tags used more often for page layout than for article structure.
LAYOUT_TAGS = frozenset("a body div head html input li section table td tr ul".split())

_PRIOR_STRENGTH = 5
_ENCLOSED_TAG_WEIGHT = 0.01
# Minimum word count used to score a title, since titles are short and often surrounded by layout tags.
_TITLE_WORDS = 8
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(Feature._fields, pa.string())
    | {"inside": pa.int64(), "seen": pa.int64()}
)
_MAIN_TEXT_SCHEMA = pa.schema({"text": pa.string()})


@dataclass(frozen=True)
class ContentModel:
    """Per-feature ``(in-article, total)`` counts. A feature with an empty name aggregates over all class names."""

    counts: dict[Feature, tuple[int, int]] = field(default_factory=dict)

    def probability(self, feature: Feature) -> float:
        """Estimate the in-article probability by updating the prior, first without the class name and then with it."""
        estimate = _prior(feature)
        for key in dict.fromkeys([feature._replace(name=""), feature]):
            article_count, total_count = self.counts.get(key, (0, 0))
            estimate = (article_count + _PRIOR_STRENGTH * estimate) / (
                total_count + _PRIOR_STRENGTH
            )
        return estimate

    def extract(self, pages: Iterable[str]) -> Iterator[str]:
        """Yield the main text of each page, with blocks in document order and separated by a blank line."""
        probabilities = {}
        for html in pages:
            tokens, scores = list(tokenize(html)), []
            for token in tokens:
                if token.feature not in probabilities:
                    probabilities[token.feature] = self.probability(token.feature)
                scores.append(_score_token(token, probabilities[token.feature]))
            span_tokens = tokens[
                _expand_to_block_boundaries(find_max_subarray(scores), tokens)
            ]
            yield _render_text(
                token
                for token in span_tokens
                if not (token.text and token.feature.furniture)
            )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no sum is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = current_sum
    return best_span


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Keep pages with exactly one ``article`` element and label them with ``article_start`` and ``article_end``.

    Being inside that element is not a model feature, so the model generalizes to pages without one.
    """
    open_tag = literal(r"<(?i)article[\s>]")
    close_tag = literal(r"</(?i)article\s*>")
    single_article_df = pages.where(
        f"regexp_count(html, {open_tag}) = 1 AND regexp_count(html, {close_tag}) = 1"
    )
    start, end = (f"length(split(html, {tag}, 2)[0])" for tag in (open_tag, close_tag))
    return extend(single_article_df, article_start=f"{start} + 1", article_end=end)


def fit_content_model(
    labelled_df: DataFrame, max_features: int = 200_000
) -> ContentModel:
    """Fit a model by counting features across all labelled pages and keeping the ``max_features`` most frequent.

    A page's article is the character range of ``html`` from ``article_start`` up to ``article_end``, excluding
    boilerplate. Rows without a valid range are ignored.
    """
    pages = labelled_df.where("article_start < article_end").select(
        sanitize_text("html"), "article_start", "article_end"
    )
    partial_counts = pages.mapInArrow(
        _count_features, from_arrow_schema(_COUNTS_SCHEMA)
    )
    counts = summarize(
        partial_counts, Feature._fields, inside="sum(inside)", seen="sum(seen)"
    )
    rows = (
        counts.orderBy(F.desc("seen"), *Feature._fields).limit(max_features).collect()
    )
    return ContentModel(
        {
            Feature(*key): (article_count, total_count)
            for *key, article_count, total_count in rows
        }
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Extract the main text of ``html`` into ``text``, replacing any existing ``text`` column. Does not shuffle."""
    return with_fields(
        pages,
        lambda batch: [list(model.extract(batch.to_pylist()))],
        _MAIN_TEXT_SCHEMA,
        "html",
    )


def _prior(feature: Feature) -> float:
    if feature.kind in (TEXT, LINK):
        return 0.01 if feature.furniture else 0.2 if feature.kind == LINK else 0.9
    if feature.element in CONTENT_TAGS:
        return 0.001
    return 0.2 if feature.furniture or feature.element in LAYOUT_TAGS else 0.9


def _score_token(token: Token, probability: float) -> float:
    if token.feature.kind not in (TEXT, LINK):
        return math.log(probability) * (_ENCLOSED_TAG_WEIGHT if token.enclosed else 1)
    n_words = _word_count(token.text)
    return probability * (
        max(n_words, _TITLE_WORDS)
        if n_words and token.feature.element == "h1"
        else n_words
    )


def _word_count(text: str) -> int:
    """Count words, estimating from the text length for scripts written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 12)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        article_counts, total_counts = Counter(), Counter()
        for row_slice in slices(batch[0]):
            for html, start, end in zip(
                *(column[row_slice].to_pylist() for column in batch.columns)
            ):
                tokens = [token for token in tokenize(html) if not token.text.isspace()]
                total_counts.update(token.feature for token in tokens)
                article = (token for token in tokens if start <= token.position < end)
                article_counts.update(
                    token.feature
                    for token in article
                    if not (token.text and token.feature.furniture)
                )
        for counts in (article_counts, total_counts):
            for feature, count in list(counts.items()):
                if feature.name:
                    counts[feature._replace(name="")] += count
        rows = [
            feature._asdict() | {"inside": article_counts[feature], "seen": n}
            for feature, n in total_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)


def _expand_to_block_boundaries(span: slice, tokens: list[Token]) -> slice:
    """Expand a span that starts or ends mid-block, such as just before a trailing link, to cover whole blocks."""

    def is_inline(i: int) -> bool:
        return 0 <= i < len(tokens) and (
            bool(tokens[i].text) or tokens[i].feature.element not in BLOCK_TAGS
        )

    start, stop = span.start, span.stop
    while start < stop and is_inline(start - 1):
        start -= 1
    while start < stop and is_inline(stop):
        stop += 1
    return slice(start, stop)


def _render_text(tokens: Iterable[Token]) -> str:
    """Render tokens as plain text. A single ``<br>`` becomes a space; a second consecutive one ends the block."""
    blocks, after_break = [[]], False
    for _, feature, text, _ in tokens:
        if text:
            blocks[-1].append(text)
            after_break &= text.isspace()
        elif feature.element in BLOCK_TAGS or feature.element == "br" and after_break:
            blocks.append([])
        elif feature.element == "br":
            blocks[-1].append(" ")
            after_break = True
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
