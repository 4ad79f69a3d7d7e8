"""Tests for the quality and toxicity classifiers, using synthetic low-quality and toxic text."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from platewatch.llm import byte_cnn, toxicity
from platewatch.llm.quality_classifier import drop_low_quality, score_quality
from platewatch.llm.sentence_svm import close_gaps
from platewatch.llm.string_kernel import Landmarks, SubsequenceKernel
from platewatch.llm.training import TrainingSample, sample_labelled_texts
from tests.helpers import frame, get_executed_plan, collect_rows
from tests.llm.corpora import documents, generate_text

INSULTS = ["nitwit", "blockhead", "scoundrel", "halfwit"]
OBFUSCATIONS = {
    "punctuation": ("N.I.T.W.I.T", "half-wit"),
    "inserted letters": ("blockxhead", "scounndrel"),
    "missing letters": ("blockhed", "scoundrl"),
    "spelt out": ("n i t w i t",),
    "spelt out with marks": ("H. A. L. F. W. I. T",),
    "stretched": ("niiiiitwiiiiit",),
}


def junk(seed, num_words):
    separator = ["!!! ", " | ", "### "][seed % 3]
    return generate_text(seed, num_words).replace(" ", separator)


def remarks(seed, *insults):
    words = generate_text(seed, 20 + seed % 60).split()
    for insult in insults:
        words.insert(random.Random(f"{seed}{insult}").randrange(len(words)), insult)
    return " ".join(f"{word}." if i % 9 == 8 else word for i, word in enumerate(words))


def make_labeled_sample(negatives, positives):
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    return TrainingSample(
        [text.encode() for text in negatives + positives], labels, 0.25
    )


def scores(model, *texts):
    return model.probabilities([text.encode() for text in texts])


@pytest.fixture(scope="module")
def quality_model():
    seeds = range(60)
    sample = make_labeled_sample(
        [junk(n, 10 + 3 * n) for n in seeds],
        [generate_text(n, 10 + 3 * n) for n in seeds],
    )
    return byte_cnn.train(sample, steps=100)


@pytest.fixture(scope="module")
def toxicity_model():
    toxic_texts = [
        remarks(n, *random.Random(n).sample(INSULTS, 1 + n % 2)) for n in range(100)
    ]
    return toxicity.train(
        make_labeled_sample([remarks(n) for n in range(100, 300)], toxic_texts),
        landmarks=64,
    )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(n % 30, 20)) for n in range(60)] + [
        (60, None),
        (None, "x"),
        (61, "y" * 9000),
    ]
    docs_df = documents(spark, rows * 2)
    label_rows = [(n, n % 2) for n in range(62)] + [
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    labels_df = frame(spark, label_rows, "doc_id long, label int")
    row_limited = sample_labelled_texts(
        docs_df, labels_df, max_rows=10, max_bytes=10_000
    )
    assert (
        6 <= len(set(row_limited.texts)) == len(row_limited.texts) <= 10
        and row_limited.base_rate == 0.5
    )
    positive_texts = {generate_text(n, 20).encode() for n in range(1, 30, 2)}
    assert [
        text in positive_texts for text in row_limited.texts
    ] == row_limited.labels.tolist()
    byte_limited = sample_labelled_texts(
        docs_df.repartition(5), labels_df, max_rows=10, max_bytes=600
    )
    assert byte_limited.has_both_labels and sum(map(len, byte_limited.texts)) <= 600
    assert byte_limited.texts[0] == row_limited.texts[0] and set(
        byte_limited.texts
    ) < set(row_limited.texts)


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 496, 497, 2000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    width = byte_cnn.FILTER_BYTES
    chunks, counts = byte_cnn.chunk_texts([b"before", text, b"after"])
    text_chunks = [
        bytes(symbol for symbol in chunk.tolist() if symbol < 256)
        for chunk in chunks[1:-1]
    ]
    assert len(text_chunks) == counts[1] > 0 and all(
        chunk in text for chunk in text_chunks
    )
    assert all(
        any(text[i : i + width] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    template_model = byte_cnn.train(make_labeled_sample([], []))
    model = byte_cnn.ByteCnn(
        *(rng.normal(0, 0.2, weights.shape) for weights in template_model)
    )
    texts = [generate_text(1, 30).encode(), junk(2, 9).encode()]
    labels = np.array([1, 0])
    gradients = model.gradients(byte_cnn.chunk_texts(texts)[0], labels)

    def compute_loss(perturbed_model):
        return -np.log(np.abs(1 - labels - perturbed_model.probabilities(texts))).mean()

    for name, weights, gradient in zip(model._fields, model, gradients):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_quality_model_classifies_unseen_texts_without_truncation(quality_model):
    seeds = range(100, 130)
    assert scores(quality_model, *(generate_text(n, n) for n in seeds)).min() > 0.7
    assert scores(quality_model, *(junk(n, n) for n in seeds)).max() < 0.3
    clean_prefix_text = f"{generate_text(1, 2000)} {junk(2, 20_000)}"
    junk_prefix_text = f"{junk(2, 2000)} {generate_text(1, 30_000)}"
    assert scores(
        quality_model, clean_prefix_text, junk_prefix_text
    ).round().tolist() == [0, 1]


def test_kernel_matches_brute_force_sum_over_subsequences():
    kernel = SubsequenceKernel()
    words = ["nitwit", "nitxwit", "twit", "ü", "aaaa", "blockhead"]

    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    gram_matrix = np.array(
        [
            [
                sum(w * extract_features(b)[u] for u, w in extract_features(a).items())
                for b in words
            ]
            for a in words
        ]
    )
    norms = np.sqrt(gram_matrix.diagonal())
    expected = (gram_matrix / np.outer(norms, norms)) ** kernel.degree
    landmarks = Landmarks(kernel, words)
    assert landmarks.similarities(words) == pytest.approx(expected, abs=1e-6)
    embeddings = landmarks.similarities(words) @ landmarks.whitening()
    assert embeddings @ embeddings.T == pytest.approx(expected, abs=1e-5)
    assert not landmarks.similarities([""]).any()


def test_toxicity_model_classifies_unseen_texts(toxicity_model):
    seeds = range(400, 440)
    assert (
        scores(toxicity_model, *map(remarks, seeds), "", generate_text(1, 50_000)).max()
        < 0.5
    )
    assert (
        scores(toxicity_model, *(remarks(n, INSULTS[n % 4]) for n in seeds)).min() > 0.5
    )


@pytest.mark.parametrize("disguised", OBFUSCATIONS.values(), ids=OBFUSCATIONS)
def test_detects_obfuscated_insults(toxicity_model, disguised):
    assert (
        scores(toxicity_model, " ".join(f"{remarks(1)}. You {x}." for x in disguised))[
            0
        ]
        > 0.5
    )


def test_close_gaps_only_joins_runs_of_single_letters(toxicity_model):
    assert (
        close_gaps("so b ê t e, a b or x y\nz".encode()).decode()
        == "so bête, a b or x y\nz"
    )
    assert (
        scores(toxicity_model, f"{remarks(1)}. You k a l o m i. You taaaaasu.")[0] < 0.5
    )


def test_detects_insults_at_end_of_long_text(toxicity_model):
    assert (
        scores(toxicity_model, f"{generate_text(1, 5000)}. You nitwit. You blockhead.")[
            0
        ]
        > 0.5
    )


@pytest.mark.parametrize("train", [byte_cnn.train, toxicity.train])
def test_single_class_training_falls_back_to_base_rate(train):
    assert scores(
        train(make_labeled_sample(["fine"], [])), "", "any text"
    ) == pytest.approx(0.25)


@pytest.mark.parametrize(
    "score, fixture",
    [(score_quality, "quality_model"), (toxicity.score_toxicity, "toxicity_model")],
)
def test_dataframe_scores_match_single_text_scores(spark, request, score, fixture):
    model = request.getfixturevalue(fixture)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "é" * 50_000),
        (5, generate_text(5, 200_000)),
    ]
    rows += [(6, junk(6, 50))] * 2 + [(None, remarks(7, *INSULTS))]
    scored_df = score(documents(spark, rows), model)
    assert "Exchange" not in get_executed_plan(scored_df)
    scored_rows = sorted(scored_df.collect(), key=lambda row: row.doc_id or 9)
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    expected_scores = [scores(model, text or "")[0] for _, text in rows]
    assert [row.score for row in scored_rows] == pytest.approx(expected_scores)
    assert [row.predicted for row in scored_rows[-2:]] == [0, 1]


def test_drop_low_quality_preserves_all_columns(spark, quality_model):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 80)), (1, junk(1, 80)), (None, generate_text(2, 80))],
    )
    filtered_df = drop_low_quality(docs_df, quality_model)
    assert collect_rows(filtered_df) == collect_rows(
        docs_df.filter("text NOT LIKE '%|%'")
    )
