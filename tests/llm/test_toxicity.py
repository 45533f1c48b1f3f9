"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    INSULTS,
    documents,
    generate_toxic_corpus,
    labels,
    edge_case_documents,
    edge_case_rows,
    random_words,
    read_column,
)
from tests.support import index_by_key, collect_rows
from tillroll.llm import deobfuscation, jobs
from tillroll.llm.corpus import read_texts, training_labels
from tillroll.llm.deobfuscation import Lattice, decode, fit_character_model, deobfuscate
from tillroll.llm.ngrams import to_code_points, extract_char_ngrams
from tillroll.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_labels = generate_toxic_corpus(400)
    return fit_toxicity(documents(spark, texts), labels(spark, toxic_labels))


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("$TUP!D,", "stupid"),
        ("shalen m o r o n vorda", "shalen moron vorda"),
        ("l.o.s.e.r", "loser"),
        ("stuuuupid looser", "stupid loser"),
        ("l 0 0 0 s 3 r", "loser"),
        ("id\N{ZERO WIDTH SPACE}iot", "idiot"),
        ("lloosseerr", "loser"),
        ("m - o - r - o - n", "moron"),
        ("ＩＤＩＯＴ m\N{CYRILLIC SMALL LETTER O}ron", "idiot moron"),
        ("st*p*d", "stupid"),
        ("m•o•r•o•n", "moron"),
        ("kane 1,000 * 2", "kane 1,000 * 2"),
        ("kane 2024 rito!!", "kane 2024 rito!!"),
    ],
)
def test_deobfuscate_restores_plain_text(model, disguised, plain):
    assert deobfuscate(pa.array([disguised]), model.characters).to_pylist() == [plain]


LEET = str.maketrans("oieast", "013457")
OBFUSCATIONS = {
    "none": str,
    "digits": lambda word: word.translate(LEET),
    "signs": lambda word: word.translate(str.maketrans("ias", "!@$")),
    "spaces": " ".join,
    "dots": ".".join,
    "commas": ",".join,
    "stars": "*".join,
    "masked vowel": lambda word: re.sub(r"\B[aeiou]", "*", word, count=1),
    "doubles": lambda word: "".join(2 * letter for letter in word),
    "spaced digits": lambda word: " ".join(word.translate(LEET)),
}


@pytest.fixture(scope="module")
def mixed_language_model(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    return fit_toxicity(
        read_texts(spark, data_dir), training_labels(spark, data_dir, "toxic")
    )


@pytest.mark.parametrize("disguise", OBFUSCATIONS.values(), ids=OBFUSCATIONS)
def test_restores_insults_whose_substrings_are_common_words(
    mixed_language_model, disguise
):
    insults = "idiot loser stupid moron trash pathetic worthless disgusting scum clown".split()

    restored = deobfuscate(
        pa.array([f"is a {disguise(word)} in" for word in insults]),
        mixed_language_model.characters,
    )

    assert restored.to_pylist() == [f"is a {word} in" for word in insults]


def test_rejoins_insults_split_into_multi_character_fragments(mixed_language_model):
    insults = "idiot loser stupid moron trash pathetic worthless disgusting scum clown".split()
    cases = {
        f"{word[:pos]} {word[pos:]}": word
        for word in insults
        for pos in range(1, len(word))
    }
    cases |= {
        "s t u pid": "stupid",
        "$tu p1d": "stupid",
        "stuuu - pid": "stupid",
        "dis gus ting": "disgusting",
    }

    restored = deobfuscate(
        pa.array([f"that {fragments} again" for fragments in cases]),
        mixed_language_model.characters,
    )

    mismatches = [
        text
        for text, word in zip(restored.to_pylist(), cases.values())
        if text != f"that {word} again"
    ]
    assert not mismatches, f"{len(mismatches)} of {len(cases)}"


def test_does_not_merge_ordinary_words_or_adjacent_texts(mixed_language_model):
    texts = [
        "that stu",
        "pid again",
        "",
        "los errores",
        "tras haber",
        "the path exists",
        "close range",
        "valid iota",
    ]

    restored = deobfuscate(pa.array(texts), mixed_language_model.characters).to_pylist()

    assert [len(text.split()) for text in restored] == [
        len(text.split()) for text in texts
    ]
    assert (
        restored
        == deobfuscate(
            pa.array(texts), mixed_language_model.characters.seeking([])
        ).to_pylist()
    )


@pytest.mark.parametrize(("filler", "disguised"), [("% ", "1 d 1 0 t"), ("%", "1d10t")])
def test_restores_word_at_every_offset_in_long_span(model, filler, disguised):
    texts = [filler * count + disguised for count in range(200)]

    restored = deobfuscate(pa.array(texts), model.characters).to_pylist()

    assert sum(re.findall(r"\w+", text) == ["idiot"] for text in restored) == len(texts)


def test_segmented_decoding_matches_unsegmented(model, monkeypatch):
    rng = random.Random(6)
    spans = pa.array(
        [" ".join("".join(random_words(rng, 30)).translate(LEET)) for _ in range(30)]
    )
    segmented = decode(spans, model.characters)

    monkeypatch.setattr(deobfuscation, "_SEGMENT_CHARS", 10_000)

    assert decode(spans, model.characters) == segmented


def test_recent_ngram_costs_are_cached(model, monkeypatch):
    spans = pa.array(
        [word.translate(LEET) for word in random_words(random.Random(7), 2000)]
    )
    char_model = model.characters.seeking([])
    lookup_counts = []
    original_find_sorted = deobfuscation.find_sorted

    def find_sorted_spy(table, keys):
        lookup_counts[-1] += len(keys)
        return original_find_sorted(table, keys)

    monkeypatch.setattr(deobfuscation, "find_sorted", find_sorted_spy)
    decoded = []
    for _ in range(2):
        lookup_counts.append(0)
        decoded.append(decode(spans, char_model))

    assert decoded[0] == decoded[1] and lookup_counts[1] < lookup_counts[0] / 4


def test_cache_collisions_do_not_corrupt_ngram_costs():
    ngrams = np.random.default_rng(0).integers(-(2**63), 2**63, 600_000)
    char_model = deobfuscation.CharacterModel.of(
        ngrams, np.arange(len(ngrams)) % 97 + 1
    )

    for _ in range(2):
        assert (char_model.cost(char_model.grams) == char_model.costs).all()


def brute_force_decode(span, char_model):
    """Return the minimum-cost decodings of a span by enumerating every path through the lattice."""
    code_points = to_code_points(pa.array([span]), after="\n")
    symbols, arc_costs = Lattice(code_points).arcs(np.arange(len(span)))
    best_costs = {}
    for path in itertools.product(
        *(np.flatnonzero(np.isfinite(row)) for row in arc_costs)
    ):
        emitting_arcs = [
            (pos, arc) for pos, arc in enumerate(path) if symbols[pos, arc]
        ]
        words = pa.array(
            "".join(chr(symbols[step]) for step in emitting_arcs).split(), pa.string()
        )
        cost = (
            sum(arc_costs[step] for step in enumerate(path))
            + char_model.cost(extract_char_ngrams(words)[1]).sum()
        )
        text = "".join(
            chr(symbols[pos, arc]) if arc else span[pos] for pos, arc in emitting_arcs
        )
        best_costs[text] = min(cost, best_costs.get(text, np.inf))
    return {
        text
        for text, cost in best_costs.items()
        if cost < min(best_costs.values()) + 1e-3
    }


def test_decoder_finds_minimum_cost_path(model):
    rng = random.Random(0)
    spans = [
        rng.choice("kmsl") + "".join(rng.choices("otta105$!.,* ", k=rng.randint(0, 6)))
        for _ in range(80)
    ]

    decoded = decode(pa.array(spans), model.characters).to_pylist()

    assert all(
        text in brute_force_decode(span, model.characters)
        for span, text in zip(spans, decoded)
    )
    assert decoded != spans


def test_obfuscated_and_plain_insults_score_equally_at_end_of_long_text(spark, model):
    clean_text = " ".join(random_words(random.Random(1), 3000))
    texts = [
        clean_text,
        f"{clean_text} idiot loser moron stupid",
        f"{clean_text} 1d10t l o s e r moooron $tupid",
    ]

    scores = index_by_key(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )

    assert scores[0] < 0.1 and scores[1] == scores[2] > 0.5


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact copies", "near copies"])
def test_duplicated_toxic_text_does_not_skew_term_selection(spark, ending):
    texts, toxic_labels = generate_toxic_corpus(400)
    rng = random.Random(3)
    clean_text = " ".join("".join(rng.choices("bcfhjqxyz", k=9)) for _ in range(425))
    duplicates = [f"{clean_text} idiot{ending.format(index)}" for index in range(200)]

    fitted_model = fit_toxicity(
        documents(spark, texts + duplicates), labels(spark, toxic_labels + [1] * 200)
    )

    held_out_texts, expected = generate_toxic_corpus(100, seed=1)
    assert (
        fitted_model.score(pa.array([*held_out_texts, clean_text])) >= 0.5
    ).tolist() == [*expected, 0]
    assert {term[:5] for term in fitted_model.terms.to_pylist()} == {
        insult[:5] for insult in INSULTS
    }


def test_learns_every_predictive_term_in_large_vocabulary(spark):
    rng = random.Random(4)
    insults = ["".join(rng.sample("bcfhjqxyz", 9)) for _ in range(300)]
    texts = [
        " ".join([*random_words(rng, 8), insult])
        for insult in insults * 12 + [""] * 9000
    ]

    fitted_model = fit_toxicity(
        documents(spark, texts), labels(spark, [1] * 3600 + [0] * 9000)
    )

    scores = fitted_model.score(
        pa.array([" ".join([insult, *random_words(rng, 8)]) for insult in insults])
    )
    assert np.count_nonzero(scores >= 0.5) == len(insults)


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs = edge_case_documents(spark, ["idiot moron loser"])

    filtered_df = drop_toxic(docs, model)

    assert filtered_df.columns == docs.columns
    assert [row["score"] for row in collect_rows(filtered_df)] == ["extra"] * len(
        edge_case_rows()
    )
    assert all(
        0 <= row["score"] <= 1 for row in collect_rows(score_toxicity(docs, model))
    )


def test_zero_max_examples_learns_no_terms_and_drops_no_rows(spark):
    texts, toxic_labels = generate_toxic_corpus(50)
    docs = documents(spark, texts)

    untrained_model = fit_toxicity(docs, labels(spark, toxic_labels), max_examples=0)

    assert (
        not len(untrained_model.terms)
        and drop_toxic(docs, untrained_model).count() == 50
    )


def test_character_model_retains_all_ngrams_for_large_character_set(spark):
    rng = random.Random(5)
    cjk_chars = list(map(chr, range(0x4E00, 0x9FA0)))
    words = ["".join(rng.sample(cjk_chars, 20)) for _ in range(18_000)]

    char_model = fit_character_model(documents(spark, [" ".join(words)]))

    assert len(char_model.grams) > 1_000_000
    assert np.isin(extract_char_ngrams(pa.array(words))[1], char_model.grams).all()


def test_held_out_accuracy(spark, sample_dir):
    toxic_labels = read_column(sample_dir, "labels", "toxic")
    rows = collect_rows(jobs.toxicity_scores(spark, sample_dir))

    assert len(rows) == len(read_column(sample_dir, "documents", "text"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    outcomes = [
        (toxic_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in toxic_labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )
