"""Language identification with word-to-n-gram backoff, based on Jauhiainen et al., "HeLI" (2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary (OOV) word
gets the mean score of its character 4-grams, backing off to 3-grams and so on down to unigrams if none are known. The
language with the highest total score for a text is predicted.

Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are
broken by the most training words, then by language name. Texts are not truncated and rows are scored independently, so
duplicate rows and rows with null ids are preserved, and empty input gives empty output. Other columns pass through
unless they share a name with an output column.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.batches import (
    find_sorted,
    find_strings,
    lengths_to_offsets,
    map_texts,
    expand_ranges,
    slices,
    split_words,
    sanitize_text,
    with_fields,
)
from tillroll.llm.ngrams import (
    SUFFIX_MASKS,
    ORDER,
    count_ngrams,
    aggregate_suffix_counts,
    extract_char_ngrams,
)
from tillroll.operators.frames import lookup, project, summarize
from tillroll.sources.scratch import materialize

UNDETERMINED = "und"

# Penalty for an OOV feature relative to the rarest known feature, in natural log units.
_OOV_PENALTY = 1.5
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
_SCORE_TOTALS_SCHEMA = pa.schema(
    {"totals": pa.list_(pa.float64()), "size": pa.int64(), "lettered": pa.bool_()}
)
_OOV_WORDS_SCHEMA = pa.schema(
    {"words": pa.list_(pa.struct({"feature": pa.string(), "uses": pa.int64()}))}
)


def _relative_log_frequencies(frequencies: np.ndarray, min_freq: float) -> np.ndarray:
    return (np.log(frequencies) - np.log(min_freq) + _OOV_PENALTY).astype(np.float32)


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse table of sorted features and their per-language ``gain``: log frequency relative to an OOV feature."""

    features: pa.Array
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    rarest: float

    @classmethod
    def of(cls, table: pa.Table, min_freq: float = 1.0) -> Self:
        """Build from ``(feature, language, frequency)`` rows. ``min_freq`` is the lowest frequency stored elsewhere."""
        table = table.sort_by([("feature", "ascending"), ("language", "ascending")])
        counts = pc.value_counts(table["feature"])
        frequencies = table["frequency"].to_numpy()
        offsets = lengths_to_offsets(counts.field("counts").to_numpy())
        min_freq = frequencies.min(initial=min_freq)
        return cls(
            counts.field("values"),
            offsets,
            table["language"].to_numpy(),
            _relative_log_frequencies(frequencies, min_freq),
            min_freq,
        )

    def mean_gains(
        self, word_idx: np.ndarray, feat_idx: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's features as a (words, languages) matrix."""
        parents, entries = expand_ranges(
            self.offsets[feat_idx], self.offsets[feat_idx + 1] - self.offsets[feat_idx]
        )
        sums = np.bincount(
            word_idx[parents] * shape[1] + self.language[entries],
            self.gain[entries],
            shape[0] * shape[1],
        )
        return (
            sums.reshape(shape)
            / np.maximum(np.bincount(word_idx, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Frequency tables for common words and all character n-grams, with languages ordered most frequent first.

    Any remaining words are stored in ``rare_words``, one row per ``feature`` with (language, frequency) ``entries``.
    """

    languages: list[str]
    words: FrequencyTable
    grams: FrequencyTable
    rare_words: DataFrame | None = None

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a (words, languages) score matrix, backing off to the longest known n-grams for OOV words."""
        shape = len(words), len(self.languages)
        feat_idx = find_strings(self.words.features, words)
        scores = self.words.mean_gains(
            np.flatnonzero(feat_idx >= 0), feat_idx[feat_idx >= 0], shape
        )

        word_idx, ngrams = extract_char_ngrams(words.filter(feat_idx < 0))
        word_idx = np.flatnonzero(feat_idx < 0)[word_idx]
        word_hits, ngram_hits = [], []
        for order in range(ORDER, 0, -1):
            feat_idx = find_sorted(
                self.grams.features.to_numpy(), ngrams & SUFFIX_MASKS[order]
            )
            word_hits.append(word_idx[feat_idx >= 0])
            ngram_hits.append(feat_idx[feat_idx >= 0])
            needs_backoff = (
                np.bincount(word_hits[-1], minlength=len(words))[word_idx] == 0
            )
            word_idx = word_idx[needs_backoff]
            ngrams = ngrams[needs_backoff]
        return scores + self.grams.mean_gains(
            np.concatenate(word_hits), np.concatenate(ngram_hits), shape
        )

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's language and softmax confidence, temperature-scaled because words are not independent."""
        if self.rare_words is not None:
            raise ValueError(
                "some words of this model are stored, so it must be applied with identify_languages"
            )
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        return self.decide(*self.sums(texts))

    def sums(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return a (languages, texts) matrix of total scores, each text's word count, and whether it has a letter."""
        words = split_words(texts, digits=False)
        by_language = np.ascontiguousarray(self.word_scores(words.distinct).T)
        totals = np.array(
            [
                np.bincount(words.row, scores[words.index], len(texts))
                for scores in by_language
            ]
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            totals.astype(np.float64),
            np.bincount(words.row, minlength=len(texts)),
            has_letters,
        )

    def unlisted_words(self, texts: pa.Array) -> pa.Array:
        """Return each text's words that are missing from the common vocabulary, with their counts."""
        words = split_words(texts, digits=False)
        is_oov = (find_strings(self.words.features, words.distinct) < 0)[words.index]
        vocab_size = len(words.distinct)
        pair_keys, counts = np.unique(
            words.row[is_oov] * vocab_size + words.index[is_oov], return_counts=True
        )
        row_idx, word_idx = np.divmod(pair_keys, max(vocab_size, 1))
        pairs = pa.StructArray.from_arrays(
            [words.distinct.take(word_idx), pa.array(counts)], ["feature", "uses"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(texts) + 1)), pairs
        )

    def corrections(self, records: pa.Array) -> np.ndarray:
        """Return the deltas to add to ``sums`` so that rare words are scored by word frequency instead of n-grams.

        ``records`` lists each text's rare words as space-delimited strings, which are much smaller to shuffle than
        nested rows. Each holds the word, its count in the text, and the language and frequency of each entry.
        """
        row_idx = pc.list_parent_indices(records).to_numpy()
        fields = pc.split_pattern(records.flatten().cast(pa.string()), " ")
        counts = pc.list_element(fields, 1).cast(pa.int64()).to_numpy()
        entries = pc.list_slice(fields, 2)
        word_idx = pc.list_parent_indices(entries).to_numpy()[::2]
        lang_idx, frequencies = (
            entries.flatten().cast(pa.float64()).to_numpy().reshape(-1, 2).T
        )
        deltas = -self.word_scores(pc.list_element(fields, 0))
        deltas[word_idx, lang_idx.astype(np.int64)] += _relative_log_frequencies(
            frequencies, self.words.rarest
        )
        return np.array(
            [np.bincount(row_idx, delta * counts, len(records)) for delta in deltas.T]
        )

    def decide(
        self, totals: np.ndarray, n_words: np.ndarray, has_letters: np.ndarray
    ) -> tuple[list[str], np.ndarray]:
        """Convert the output of ``sums`` to a predicted language and confidence score for each text."""
        logits = (totals - totals.max(axis=0)) / np.sqrt(np.maximum(n_words, 1))
        predictions = zip(totals.argmax(axis=0), has_letters)
        labels = [
            self.languages[lang_idx] if has_letter else UNDETERMINED
            for lang_idx, has_letter in predictions
        ]
        return labels, has_letters / np.exp(logits).sum(axis=0)


def fit_language_model(
    docs: DataFrame, max_features: int = 4_000_000, max_languages: int = 1000
) -> LanguageModel:
    """Fit a model on the word and character n-gram counts of ``text``, using rows with a non-null ``lang``.

    No words or n-grams are pruned. At most ``max_features`` words are sent to the tasks: those whose frequency in some
    language is at least the number of languages divided by ``max_features``. Rarer words are materialized and scored
    through a join, with the same result. Raises ``ValueError`` if ``lang`` has more than ``max_languages`` values.
    """
    labelled_df = docs.where("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_counts = labelled_df.mapInArrow(
        _count_words, "lang STRING, word STRING, uses BIGINT"
    )
    word_counts = materialize(
        summarize(partial_counts, ["lang", "word"], uses="sum(uses)"), "language-words"
    )

    lang_counts = summarize(
        word_counts, ["lang"], words="sum(uses)", grams="sum(uses * (length(word) + 1))"
    )
    ranked_langs = (
        lang_counts.orderBy(F.desc("words"), "lang").limit(max_languages + 1).collect()
    )
    if len(ranked_langs) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    rows = [(lang_idx, *row) for lang_idx, row in enumerate(ranked_langs)]
    totals_df = docs.sparkSession.createDataFrame(
        rows, "language SMALLINT, lang STRING, words BIGINT, grams BIGINT"
    )

    def to_frequencies(
        counts: DataFrame, feature_col: str, total_col: str
    ) -> DataFrame:
        freq_df = counts.join(F.broadcast(totals_df), "lang").withColumn(
            "frequency", F.col("uses") / F.col(total_col)
        )
        return freq_df.select(
            F.col(feature_col).alias("feature"), "language", "frequency"
        )

    entries_expr = "sort_array(collect_list(struct(language, frequency)))"
    vocab_df = materialize(
        summarize(
            to_frequencies(word_counts, "word", "words"),
            ["feature"],
            entries=entries_expr,
        ),
        "vocabulary",
    )
    is_common = F.array_max("entries.frequency") >= len(ranked_langs) / max_features
    common_df = vocab_df.where(is_common).selectExpr("feature", "inline(entries)")
    rare_df = vocab_df.where(~is_common)
    min_freq = rare_df.selectExpr("min(array_min(entries.frequency))").first()[0]

    ngram_counts = aggregate_suffix_counts(
        word_counts.mapInArrow(_count_ngrams, "gram BIGINT, uses BIGINT, lang STRING"),
        ["lang"],
    )
    return LanguageModel(
        languages=[row.lang for row in ranked_langs],
        words=FrequencyTable.of(common_df.toArrow(), min_freq or 1.0),
        grams=FrequencyTable.of(
            to_frequencies(ngram_counts, "gram", "grams").toArrow()
        ),
        rare_words=rare_df if min_freq else None,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, replacing any existing columns with those names.

    No shuffle is needed unless the model has ``rare_words``. These are joined to the rows on a hash of the text after
    the text has been processed, so the text column is shuffled only if the caller keeps it.
    """
    if model.rare_words is None:
        return with_fields(docs, model.predict, _PREDICTION_SCHEMA)
    base_model = replace(model, rare_words=None)

    def compute_totals(texts: pa.Array) -> tuple:
        totals, n_words, has_letters = base_model.sums(texts)
        return totals.T.tolist(), n_words, has_letters

    def compute_corrections(records: pa.Array) -> pa.Array:
        return pa.array(
            base_model.corrections(records).T.tolist(),
            _SCORE_TOTALS_SCHEMA.field("totals").type,
        )

    def predict_with_corrections(sums: pa.Array, corrections: pa.Array) -> pa.Array:
        totals, deltas = (
            arr.flatten().to_numpy().reshape(-1, len(base_model.languages))
            for arr in (sums.field("totals"), corrections)
        )
        totals = totals.copy()
        totals[corrections.is_valid().to_numpy(zero_copy_only=False)] += deltas
        n_words, has_letters = (
            sums.field(name).to_numpy(zero_copy_only=False)
            for name in ("size", "lettered")
        )
        labels, scores = base_model.decide(totals.T, n_words, has_letters)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)],
            fields=list(_PREDICTION_SCHEMA),
        )

    hashed_df = docs.withColumn(
        "_digest", F.unhex(F.sha2(sanitize_text("text"), 256).substr(1, 32))
    )
    oov_words = map_texts(
        lambda texts: [base_model.unlisted_words(texts)], _OOV_WORDS_SCHEMA
    )["words"]
    entries_expr = "array_join(transform(entries, entry -> concat(entry.language, ' ', entry.frequency)), ' ')"
    rare_df = project(model.rare_words, "feature", entries=entries_expr)
    matched_df = lookup(
        hashed_df.select("_digest", F.inline(oov_words)), rare_df, ["feature"], "inner"
    )
    records_df = summarize(
        matched_df,
        ["_digest"],
        rare="sort_array(collect_set(concat(feature, ' ', uses, ' ', entries)))",
    )
    corrections_df = records_df.select(
        "_digest",
        F.arrow_udf(compute_corrections, "ARRAY<DOUBLE>")("rare").alias("_changes"),
    )
    scored_df = lookup(
        hashed_df.withColumn("_sums", map_texts(compute_totals, _SCORE_TOTALS_SCHEMA)),
        corrections_df,
        ["_digest"],
    )
    result = F.arrow_udf(
        predict_with_corrections, from_arrow_schema(_PREDICTION_SCHEMA)
    )("_sums", "_changes")
    return scored_df.withColumns(
        {name: result[name] for name in _PREDICTION_SCHEMA.names}
    ).drop("_digest", "_sums", "_changes")


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        for row_slice in slices(batch["text"]):
            words = split_words(
                batch["text"][row_slice].cast(pa.string()), digits=False
            )
            counts = np.bincount(words.index)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "word": words.distinct,
                    "uses": counts,
                }
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        counts = count_ngrams(batch["word"].cast(pa.string()), batch["uses"].to_numpy())
        yield from counts.append_column(
            "lang", pa.repeat(lang, len(counts))
        ).to_batches()
