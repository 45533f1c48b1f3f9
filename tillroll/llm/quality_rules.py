"""Learn interpretable quality rules from labels by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

A rule is a conjunction of thresholds on text statistics that rejects a document. Rules are grown on two thirds of the
labelled documents, pruned on the rest, and emitted in order as one Spark ``CASE`` expression. Rows are processed only
in Spark SQL: each learning step aggregates over all of them and collects a small histogram to the driver.

A null or empty text has no words and fails the base checks. Statistics are computed per row over the full text, so
duplicate rows and null ids are preserved, and an empty table stays empty. Ties between conditions are broken by the
order of ``FEATURES``. Unless both classes are labelled, no rules are learned and only the base checks apply. Only
``doc_id`` and ``text`` are read, so other columns cannot cause name collisions.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tillroll.functions.sql import NULL_STRING, first_matching_label, literal, struct
from tillroll.llm.training import clean_labels
from tillroll.operators.frames import compute_once, extend, project, summarize
from tillroll.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features available to rules, as SQL expressions over the columns of ``text_statistics``.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "word_count": "double(n_words)",
}


class Condition(NamedTuple):
    """A threshold on one of the ``FEATURES``. Its string form is a human-readable Spark SQL predicate."""

    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:g}"


type Rule = tuple[Condition, ...]


def format_rule(rule: Rule) -> str:
    """Return the SQL predicate that matches the documents a rule rejects."""
    return " AND ".join(map(str, rule)) or "true"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` with statistics of its ``text``, computed per row without a shuffle.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` non-blank lines that
    duplicate an earlier one, and ``n_repeat_words`` words covered by a trigram that occurs more than once.
    """
    texts = project(docs, "doc_id", text="nvl(text, '')")
    tokenized = compute_once(
        texts, "words", f"regexp_extract_all(text, {literal(WORD)}, 0)"
    )
    # Sorting makes identical trigrams adjacent. The hash only speeds up comparisons; equality is checked on the words.
    trigram_struct = struct(hash="xxhash64(gram)", gram="gram", at="at")
    trigrams = "transform(slice(words, 3, size(words)), (word, at) -> concat_ws(' ', words[at], words[at + 1], word))"
    sorted_trigrams = (
        f"sort_array(transform({trigrams}, (gram, at) -> {trigram_struct}))"
    )
    partial_stats = project(
        tokenized,
        "doc_id",
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=_count_characters(SYMBOLS),
        n_capitals=_count_characters(r"\p{Lu}+"),
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD)})",
        windows=f"explode(array({sorted_trigrams}))",
    )
    duplicates = "filter(windows, (own, at) -> own.gram IN (get(windows, at - 1).gram, get(windows, at + 1).gram))"
    duplicate_positions = f"flatten(transform({duplicates}, own -> array(own.at, own.at + 1, own.at + 2)))"
    statistics = extend(
        partial_stats,
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint(size(array_distinct({duplicate_positions})))",
    )
    return extend(statistics.drop("lines", "windows"), base_failed=f"({BASE_FAILED})")


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules from ``labels`` (``doc_id``, and ``label`` 0 for bad) to reject bad documents the base checks miss.

    Learning stops at the first rule that covers fewer than ``min_support`` bad documents or has a holdout precision of
    0.5 or less.
    """
    labelled = (
        statistics.where("NOT base_failed")
        .drop("label")
        .join(clean_labels(labels), "doc_id")
    )
    examples = project(
        labelled, bad="label = 0", growing="pmod(xxhash64(doc_id), 3) > 0", **FEATURES
    )
    uncovered = materialize(examples, "rule-examples")
    rules = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            uncovered.where("growing"), max_conditions, min_support
        )
        rule = unpruned_rule and _prune_rule(
            uncovered.where("NOT growing"), unpruned_rule
        )
        if not rule:
            break
        rules.append(rule)
        uncovered = uncovered.where(f"NOT ({format_rule(rule)})")
    return rules


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``kept`` flag and ``failed_rule``, the text of the first learned rule that rejects the document, if any."""
    decision_list = (
        first_matching_label({format_rule(rule): format_rule(rule) for rule in rules})
        if rules
        else NULL_STRING
    )
    evaluated = extend(extend(statistics, **FEATURES), failed_rule=decision_list).drop(
        *FEATURES
    )
    return extend(evaluated, kept="NOT base_failed AND failed_rule IS NULL")


def _count_characters(pattern: str) -> str:
    return f"bigint(length(concat_ws('', regexp_extract_all(text, {literal(pattern)}, 0))))"


class _Candidate(NamedTuple):
    gain: float
    condition: Condition
    bad: int
    good: int


def _grow_rule(examples: DataFrame, max_conditions: int, min_support: int) -> Rule:
    """Greedily add the condition with the highest information gain until the rule covers no good documents."""
    rule = ()
    while len(rule) < max_conditions:
        candidates = _candidates(_compute_histogram(examples.where(format_rule(rule))))
        eligible = [
            candidate
            for candidate in candidates
            if candidate.gain > 0 and candidate.bad >= min_support
        ]
        if not eligible:
            break
        best = max(eligible, key=lambda candidate: candidate.gain)
        rule += (best.condition,)
        if not best.good:
            break
    return rule


def _compute_histogram(examples: DataFrame) -> list[Row]:
    """Count bad and good documents per feature bin. Log-scale bins 3% wide keep the result small at any row count."""
    values = examples.selectExpr(
        "bad", f"posexplode(array({', '.join(FEATURES)})) AS (feature, value)"
    )
    binned = extend(values, bin="floor(32 * ln(value + 0.001))")
    aggregates = {
        "bad": "count_if(bad)",
        "good": "count_if(NOT bad)",
        "low": "min(value)",
        "high": "max(value)",
    }
    return sorted(summarize(binned, ["feature", "bin"], **aggregates).collect())


def _candidates(histogram: list[Row]) -> Iterator[_Candidate]:
    """Yield ``<`` and ``>=`` conditions at the midpoint between each pair of adjacent bins, with their FOIL gain."""
    for feature, (_, rows) in zip(
        FEATURES, groupby(histogram, lambda row: row.feature)
    ):
        bins = list(rows)
        total_bad = sum(row.bad for row in bins)
        total_good = sum(row.good for row in bins)
        bad_below = good_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.bad
            good_below = good_below + lower.good
            threshold = float(f"{(lower.high + upper.low) / 2:.4g}")
            split_counts = {
                "<": (bad_below, good_below),
                ">=": (total_bad - bad_below, total_good - good_below),
            }
            for comparison, (bad, good) in split_counts.items():
                if bad:
                    gain = bad * math.log(
                        bad * (total_bad + total_good) / ((bad + good) * total_bad)
                    )
                    yield _Candidate(
                        gain, Condition(feature, comparison, threshold), bad, good
                    )


def _prune_rule(holdout: DataFrame, rule: Rule) -> Rule:
    """Return the shortest prefix with the best holdout precision, or an empty rule unless that exceeds 0.5."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    precisions = holdout.selectExpr(
        *(f"avg(IF({format_rule(prefix)}, int(bad), NULL))" for prefix in prefixes)
    ).first()
    precision, best_prefix = max(
        zip(precisions, prefixes), key=lambda pair: pair[0] or 0
    )
    return best_prefix if (precision or 0) > 0.5 else ()
