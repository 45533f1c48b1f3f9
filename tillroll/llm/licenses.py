"""Licence detection in pure Spark SQL, using a positional inverted index of rare words.

Template words are weighted by their inverse document frequency (IDF) in the corpus, and each template is indexed by a
rare anchor word and its position. Each occurrence of an anchor word in a text gives a candidate start position for the
template. The template's other postings are checked against the text relative to that position, and a candidate matches
if it covers enough of their weight and contains every key phrase. Matching is done per row, so no text is shuffled.

Null or empty texts have no words and no matches. Texts are not truncated and rows are scanned independently, so
duplicate rows and rows with null ids are preserved, and empty input gives empty output. On an IDF tie, the earlier word
is the anchor. Only ``doc_id`` and ``text`` are read, so other columns cannot cause name collisions.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillroll.functions.sql import let, literal, is_in, struct
from tillroll.llm.license_templates import DEFAULT_TEMPLATES, Template
from tillroll.operators.frames import compute_once, extend, project

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWERCASE_TEXT = (
    f"translate(nvl(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, {literal(WORD)}, 0)"
_INDEX_SCHEMA = "MAP<STRING, ARRAY<STRUCT<template: INT, at: INT>>>"
_TEMPLATES_SCHEMA = (
    "ARRAY<STRUCT<label: STRING, slack: INT, phrases: ARRAY<STRING>,"
    " postings: ARRAY<STRUCT<word: STRING, at: INT, weight: DOUBLE>>>>"
)


def tokenize_template(text: str) -> list[str]:
    """Split template text into words, using the same tokenization as for documents."""
    return re.findall(WORD, re.sub("[A-Z]+", lambda match: match[0].lower(), text))


def compute_word_idf(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word over all ``docs``."""
    vocabulary = sorted(
        {word for template in templates for word in tokenize_template(template.wording)}
    )
    # Append an empty-string sentinel to every document, so its count is the total document count.
    terms_expr = f"array_append(array_distinct(filter({_WORDS}, word -> {is_in('word', vocabulary)})), '')"
    doc_counts = dict(
        project(docs, word=f"explode_outer({terms_expr})")
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    idf: Mapping[str, float] | None = None,
    min_coverage: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each row, with all template matches sorted by position.

    Each match has a ``start`` word offset, a ``template`` index, a ``label`` and a ``coverage``: the fraction of the
    template's weight found within ``slack`` words of the expected positions, which must be at least ``min_coverage``.
    A template is indexed by the rarest word in its key phrases. Every match must contain that word, so none is missed.
    Pass a precomputed ``idf`` from ``compute_word_idf`` to save a pass over the corpus.
    """
    index, entries = _build_index(
        templates, idf or compute_word_idf(docs, templates), slack
    )
    tokenized_df = compute_once(docs.select("doc_id", "text"), "words", _WORDS).drop(
        "text"
    )

    anchor_positions = (
        f"filter(sequence(0, size(words)), at -> {is_in('get(words, at)', index)})"
    )
    candidate = struct(start="at - posting.at", template="posting.template")
    anchor_candidates = f"transform({_nested_literal(index, _INDEX_SCHEMA)}[words[at]], posting -> {candidate})"
    candidates = f"flatten(transform({anchor_positions}, at -> {anchor_candidates}))"

    in_window = f"array_contains({_word_window_expr('posting.at', '1')}, posting.word)"
    coverage = f"round(aggregate(entry.postings, 0D, (sum, posting) -> sum + IF({in_window}, posting.weight, 0)), 6)"
    region = f"concat(' ', array_join({_word_window_expr('0', 'size(entry.postings)')}, ' '), ' ')"
    has_phrases = let(
        "region", region, "forall(entry.phrases, phrase -> contains(region, phrase))"
    )
    match = struct(
        start="greatest(place.start, 0)",
        template="place.template",
        label="entry.label",
        coverage="share",
    )
    match_or_null = let(
        "share",
        coverage,
        f"IF(share >= {literal(min_coverage)} AND {has_phrases}, {match}, NULL)",
    )
    candidate_match = let(
        "entry",
        f"{_nested_literal(entries, _TEMPLATES_SCHEMA)}[place.template]",
        match_or_null,
    )
    matches = f"sort_array(array_compact(transform({candidates}, place -> {candidate_match})))"
    return extend(tokenized_df, n_words="bigint(size(words))", matches=matches).drop(
        "words"
    )


def _build_index(
    templates: Sequence[Template], idf: Mapping[str, float], slack: int
) -> tuple[dict, list[dict]]:
    """Build the inverted index of anchor words, plus each template's weighted postings and key phrases."""
    index, entries = defaultdict(list), []
    for template_idx, (label, text) in enumerate(templates):
        words, required_positions, phrases = [], [], []
        for segment_idx, segment in enumerate(re.split(r"[\[\]]", text)):
            segment_words = tokenize_template(segment)
            if segment_idx % 2:
                required_positions += range(len(words), len(words) + len(segment_words))
                phrases.append(f" {' '.join(segment_words)} ")
            words += segment_words
        if not required_positions:
            raise ValueError(f"the template {text!r} has no key phrase")
        anchor_pos = max(
            required_positions, key=[idf[word] for word in words].__getitem__
        )
        index[words[anchor_pos]].append({"template": template_idx, "at": anchor_pos})

        total_idf = sum(idf[word] for word in words)
        postings = [
            {"word": word, "at": pos, "weight": idf[word] / total_idf}
            for pos, word in enumerate(words)
        ]
        is_exact = len(phrases) == 1 and len(required_positions) == len(words)
        entries.append(
            {
                "label": label,
                "slack": 0 if is_exact else slack,
                "phrases": phrases,
                "postings": postings,
            }
        )
    return index, entries


def _nested_literal(value: object, schema: str) -> str:
    """Build a nested SQL literal as JSON, which the optimiser parses once through constant folding."""
    return f"from_json({literal(json.dumps(value))}, {literal(schema)})"


def _word_window_expr(offset: str, count: str) -> str:
    """Build SQL for the document words aligned with ``count`` template words from ``offset``, padded by the slack."""
    start = f"greatest(place.start + {offset} - entry.slack, 0)"
    return f"slice(words, {start} + 1, greatest(place.start + {offset} + {count} + entry.slack - {start}, 0))"
