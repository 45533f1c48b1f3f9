from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    labels,
    edge_case_documents,
    edge_case_rows,
    random_words,
    read_column,
)
from tests.support import collect_rows
from tillroll.llm import jobs
from tillroll.llm.quality_network import (
    FILTER_BYTES,
    PADDING,
    QualityNetwork,
    chunk_texts,
    fit_quality_network,
    score_quality,
    init_network,
)


@pytest.mark.parametrize("length", [0, 3, 128, 129, 248, 249, 5000])
def test_chunks_cover_every_filter_window(length):
    data = bytes(np.random.default_rng(length).integers(32, 127, length, np.uint8))

    chunks = chunk_texts(pa.array(["before", data.decode(), "after"]))

    text_chunks = [
        bytes(chunk[chunk != PADDING].tolist())
        for chunk in chunks.values[chunks.offsets[1] : chunks.offsets[2]]
    ]
    assert text_chunks and all(chunk in data for chunk in text_chunks)
    assert all(
        any(data[pos : pos + FILTER_BYTES] in chunk for chunk in text_chunks)
        for pos in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork(
        *(weights + rng.normal(0, 0.1, weights.shape) for weights in init_network(rng))
    )
    texts = pa.array(
        [
            bytes(rng.integers(32, 127, length, np.uint8)).decode()
            for length in (0, 60, 400)
        ]
    )
    targets = np.array([1, 0, 1])

    def loss(name, perturbation):
        scores = network._replace(
            **{name: getattr(network, name) + perturbation}
        ).score(texts)
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in (
        network.gradients(chunk_texts(texts), targets)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (loss(name, delta) - loss(name, -delta)) / 2, rel=1e-3
        ), name


@pytest.mark.parametrize(
    "known", [[], [0, 1, None, 1, 0, 1, 0, 1, 0, 1]], ids=["no labels", "some labels"]
)
def test_edge_case_rows_get_valid_scores(spark, known):
    docs = edge_case_documents(spark)

    network = fit_quality_network(docs, labels(spark, known), steps=5)

    scores = [row["score"] for row in collect_rows(score_quality(docs, network))]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert (set(scores) == {0.5}) == (not known)


def test_learns_to_detect_localized_noise_in_long_texts(spark):
    # The injected noise is synthetic.
    rng = Random(0)
    targets = [index % 2 for index in range(120)]
    texts = [" ".join(random_words(rng, 1200))[:6000] for _ in targets]
    texts = [
        text if label else text[:200] + "#$%&" * 30 + text[320:]
        for text, label in zip(texts, targets)
    ]

    network = fit_quality_network(
        documents(spark, texts[:80]), labels(spark, targets[:80]), steps=60
    )

    assert (
        np.count_nonzero((network.score(pa.array(texts[80:])) >= 0.5) == targets[80:])
        == 40
    )


def test_held_out_accuracy(spark, sample_dir):
    quality = read_column(sample_dir, "labels", "quality")
    rows = collect_rows(jobs.quality_scores(spark, sample_dir))

    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in quality]
    assert len(rows) == len(read_column(sample_dir, "documents", "text"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    assert (
        np.mean([row["predicted"] == quality[row["doc_id"]] for row in eval_rows])
        >= 0.96
    )
