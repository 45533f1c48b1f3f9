"""Obfuscation-resistant toxicity scoring: texts are deobfuscated, then scored with a learned lexicon.

Null text is treated as empty, and empty text scores as a text with no lexicon terms. Texts are never truncated.
Each row is scored on its text alone, so duplicate rows and rows with null ids are preserved, and empty input gives
empty output. Duplicates of a labelled text count as one example. No terms are learned unless both classes are present,
and with no labels every score is below 0.5. Other columns pass through unless an output column has the same name.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    find_strings,
    map_texts,
    slices,
    split_words,
    with_fields,
)
from tillroll.llm.deobfuscation import CharacterModel, fit_character_model, deobfuscate
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.training import Adam, sample_labelled_docs, sigmoid
from tillroll.operators.frames import extend, project, summarize
from tillroll.sources.scratch import materialize

# A term is either a whole word or a prefix of one of these lengths followed by "*", which also matches inflections.
STEM_LENGTHS = (5, 6, 7)

# Insults are obfuscated far more often than other words, so the decoder assumes one insult per four counted words.
_INSULT_SHARE = 0.25
_MIN_LIFT, _MIN_EVIDENCE = 4.0, 10.0
_SPARSITY, _PRIOR_LOGIT, _STEPS = 8.0, -2.0, 600

_SCORE_SCHEMA = pa.schema({"score": pa.float64()})
_RESTORED_SCHEMA = pa.schema({"restored": pa.string()})
_TERM_FEATURES_SCHEMA = pa.schema(
    {
        "terms": pa.list_(pa.int32()),
        "strengths": pa.list_(pa.float32()),
        "size": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus a logistic regression on matched ``terms`` and text length."""

    characters: CharacterModel
    terms: pa.Array
    weights: np.ndarray
    bias: float
    size_weight: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_idx, term_idx, tf, log_lengths = _extract_term_features(
            deobfuscate(texts, self.characters), self.terms
        )
        term_logits = np.bincount(row_idx, tf * self.weights[term_idx], len(texts))
        return sigmoid(self.bias + self.size_weight * log_lengths + term_logits)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the lexicon on at most ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic. Feature selection runs in Spark over all terms of the
    deobfuscated examples, and the selected features are collected to the driver to fit their weights jointly. The
    character model is then updated to favour words with a positive weight and to match them across spaces.
    """
    char_model = fit_character_model(docs)
    deobfuscated = deobfuscate_texts(
        sample_labelled_docs(docs, labels, max_examples), char_model
    )
    examples = _downweight_duplicates(
        materialize(
            deobfuscated.select("doc_id", "label", "restored"), "toxicity-examples"
        )
    )
    candidates = _select_discriminative_terms(examples)
    terms = candidates["term"].combine_chunks().cast(pa.string())

    def featurize(texts: pa.Array) -> tuple:
        row_idx, term_idx, tf, log_lengths = _extract_term_features(texts, terms)
        offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (term_idx.astype("i4"), tf.astype("f4"))
        )
        return *lists, log_lengths

    features = (
        with_fields(examples, featurize, _TERM_FEATURES_SCHEMA, "restored")
        .drop("restored")
        .toArrow()
        .sort_by("doc_id")
    )
    g_stats = candidates["evidence"].to_numpy()
    weights, bias, size_weight = _fit_weights(features, _SPARSITY / g_stats)
    lexicon = terms.filter(weights > 0)

    whole_word_idx = np.flatnonzero(
        ~pc.ends_with(terms, "*").to_numpy(zero_copy_only=False)
    )
    insult_idx = np.intersect1d(
        whole_word_idx, _extract_term_features(terms, lexicon)[0]
    )
    tuned_model = char_model.favouring(
        terms.take(insult_idx),
        _INSULT_SHARE * g_stats[insult_idx] / g_stats[insult_idx].sum(),
    )
    target_terms = lexicon.to_pylist() + terms.take(insult_idx).to_pylist()
    return ToxicityModel(
        tuned_model.seeking(target_terms),
        lexicon,
        weights[weights > 0],
        bias,
        size_weight,
    )


def deobfuscate_texts(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Add ``restored``: the ``text`` with leetspeak, inserted spacing and repeated characters normalized."""
    return with_fields(
        docs, lambda texts: [deobfuscate(texts, char_model)], _RESTORED_SCHEMA
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, replacing any existing column of that name. Requires no shuffle."""
    return with_fields(docs, lambda texts: [model.score(texts)], _SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.where(
        map_texts(lambda texts: [model.score(texts)], _SCORE_SCHEMA)["score"]
        < threshold
    )


def _extract_term_features(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Return square-root term frequencies as row-sorted COO arrays (row, term, value), and log-scaled text lengths."""
    words = split_words(texts)
    stems = (
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in STEM_LENGTHS
    )
    flat_idx = []
    for forms in (
        words.distinct,
        *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
    ):
        term_idx = find_strings(terms, forms)[words.index]
        flat_idx.append(words.row[term_idx >= 0] * len(terms) + term_idx[term_idx >= 0])
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    row_idx, term_idx = np.divmod(flat_idx, max(len(terms), 1))
    return (
        row_idx,
        term_idx,
        np.sqrt(counts),
        np.log1p(np.bincount(words.row, minlength=len(texts)) / 100),
    )


def _downweight_duplicates(examples: DataFrame) -> DataFrame:
    """Add ``portion``, a sample weight that sums to 1 over a text's exact and near duplicates with the same label.

    The number of examples is bounded, so their ids are safe to broadcast.
    """
    groups = near_duplicate_groups(project(examples, "doc_id", text="restored")).select(
        "doc_id", "component_id"
    )
    members = materialize(
        groups.join(F.broadcast(examples.select("doc_id", "label")), "doc_id"),
        "toxicity-copies",
    )
    group_weights = summarize(
        members, ["component_id", "label"], portion="1 / count(*)"
    )
    doc_weights = members.join(
        F.broadcast(group_weights), ["component_id", "label"]
    ).select("doc_id", "portion")
    return examples.join(F.broadcast(doc_weights), "doc_id")


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["restored"]):
            words = split_words(batch["restored"][rows].cast(pa.string()))
            vocab_size = len(words.distinct)
            row_idx, word_idx = np.divmod(
                pc.unique(words.row * vocab_size + words.index).to_numpy(),
                max(vocab_size, 1),
            )
            is_toxic, weights = (
                batch["label"][rows].to_numpy()[row_idx] == 1,
                batch["portion"][rows].to_numpy()[row_idx],
            )
            counts = [
                np.bincount(word_idx[mask], weights[mask], vocab_size).astype(
                    np.float64
                )
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([words.distinct, *counts], ["word", "toxic", "clean"])


def _select_discriminative_terms(examples: DataFrame) -> pa.Table:
    """Return all terms far more frequent in toxic examples than in clean ones, with the G-statistic as ``evidence``."""
    partial_counts = examples.mapInArrow(
        _count_by_label, "word STRING, toxic DOUBLE, clean DOUBLE"
    )
    # Round so that floating-point summation order does not affect the model.
    sums = {"toxic": "round(sum(toxic), 7)", "clean": "round(sum(clean), 7)"}
    words = materialize(summarize(partial_counts, ["word"], **sums), "toxicity-words")
    base_rate = words.selectExpr(
        "round(nvl(sum(toxic), 0) + 1, 3) / round(nvl(sum(toxic + clean), 0) + 2, 3)"
    ).first()[0]

    stems = ", ".join(
        f"IF(length(word) >= {size}, concat(left(word, {size}), '*'), NULL)"
        for size in STEM_LENGTHS
    )
    forms = project(
        words, "toxic", "clean", term=f"explode(array(word, {stems}))"
    ).where("term IS NOT NULL")
    high_lift = summarize(forms, ["term"], **sums).where(
        f"toxic / {base_rate!r}D >= {_MIN_LIFT} * clean / {1 - base_rate!r}D"
    )
    summands = (
        f"IF({column} > 0, {column} * ln({column} / (toxic + clean) / {expected!r}D), 0)"
        for column, expected in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    significant = extend(high_lift, evidence=f"2 * ({' + '.join(summands)})").where(
        f"evidence >= {_MIN_EVIDENCE}"
    )
    return significant.select("term", "evidence").toArrow().sort_by("term")


def _fit_weights(
    features: pa.Table, penalties: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit a logistic regression with non-negative term weights and an adaptive lasso penalty.

    Terms with weak evidence are penalised most, so a word that merely co-occurs with insults gets zero weight.
    """
    term_lists = features["terms"].combine_chunks()
    row_idx = pc.list_parent_indices(term_lists).to_numpy()
    term_idx = term_lists.flatten().to_numpy()
    tf = features["strengths"].combine_chunks().flatten().to_numpy()
    log_lengths, labels, sample_weights = (
        features[name].to_numpy() for name in ("size", "label", "portion")
    )

    prior = np.array([_PRIOR_LOGIT, 0.0])
    weights = np.zeros(len(penalties))
    base_coefs = prior.copy()
    optimiser = Adam([weights, base_coefs], rate=0.2, steps=_STEPS)
    for _ in range(_STEPS):
        errors = (
            sigmoid(
                base_coefs[0]
                + base_coefs[1] * log_lengths
                + np.bincount(row_idx, tf * weights[term_idx], len(labels))
            )
            - labels
        )
        errors *= sample_weights
        term_gradients = np.bincount(
            term_idx, tf * errors[row_idx], len(weights)
        ) + penalties * (1 + 0.2 * weights)
        optimiser.step(
            [
                term_gradients,
                np.array([errors.sum(), errors @ log_lengths]) + base_coefs - prior,
            ]
        )
        np.maximum(weights, 0, out=weights)
    return weights, *base_coefs.tolist()
