import math
from collections import Counter

import pytest

from platewatch.llm.quality_rules import (
    DEFAULT_MIN_LOG_RATIO,
    fit_log_ratios,
    fit_min_log_ratio,
    apply_quality_rules,
)
from tests.helpers import frame, get_executed_plan, collect_rows
from tests.llm.corpora import documents, generate_text, has_python_operator


def make_distinct_words(count):
    return " ".join(f"w{i:06}" for i in range(count))


# Each case: (text, words, word characters, symbols, repeated lines, repeated words, failed).
CASES = [
    (None, 0, 0, 0, 0, 0, True),
    (" \n\n \t", 0, 0, 0, 0, 0, True),
    ("é\xa0😀\x0b<b>#", 2, 7, 3, 0, 0, True),
    ("a\n \na\n \na \nA\na", 5, 5, 0, 2, 0, True),
    ("a a a a", 4, 4, 0, 0, 4, True),
    ("a b c x a b\nc a b cd", 10, 11, 0, 0, 6, True),
    (make_distinct_words(49), 49, 343, 0, 0, 0, True),
    (make_distinct_words(25) + " r" * 25, 50, 200, 0, 0, 25, False),
    (make_distinct_words(25) + " r" * 26, 51, 201, 0, 0, 26, True),
    (
        f"{make_distinct_words(100_000)} {make_distinct_words(3)}",
        100_003,
        700_021,
        0,
        0,
        6,
        False,
    ),
]


def test_computes_counts_without_python_udfs_or_shuffle(spark):
    docs = documents(spark, [(None, case[0]) for case in CASES * 2])
    result = apply_quality_rules(docs, log_ratios=[0.0])
    assert collect_rows(result) == Counter(
        (None, *case[1:], not case[-1], 0.0) for case in CASES * 2
    )
    assert not has_python_operator(
        get_executed_plan(result)
    ) and "Exchange" not in get_executed_plan(result)


def test_log_ratio_matches_exact_ngram_counts(spark):
    texts = ["a b a", "b b", "c a"]
    buckets = 50_000
    prior = 2
    docs = documents(spark, enumerate(texts * 5000))
    ratios = fit_log_ratios(
        docs.filter("doc_id = 0"), docs, buckets, smoothing=prior / buckets
    )

    def ngrams(text):
        return [*text.split(), *zip(text.split(), text.split()[1:])]

    trusted = Counter(ngrams(texts[0]))
    raw = Counter(g for t in texts * 5000 for g in ngrams(t))

    def log_ratio(ngram):
        p_corpus = (raw[ngram] + 0.5) / (raw.total() + buckets / 2)
        return math.log(
            (trusted[ngram] + prior * p_corpus) / (trusted.total() + prior) / p_corpus
        )

    actual = (
        apply_quality_rules(documents(spark, enumerate(texts)), ratios)
        .orderBy("doc_id")
        .collect()
    )
    expected = [sum(map(log_ratio, ngrams(text))) / len(ngrams(text)) for text in texts]
    assert [row.log_ratio for row in actual] == pytest.approx(expected)


def test_keeps_unseen_clean_texts_and_rejects_synthetic_junk(spark):
    texts = [
        generate_text(n, 300) if n % 5 else generate_text(n, 300).replace(" ", "## ")
        for n in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    ratios = fit_log_ratios(
        docs.filter("doc_id < 100 AND doc_id % 5 > 0"), docs, buckets=2000
    )
    result = apply_quality_rules(docs.filter("doc_id >= 100"), ratios)
    verdicts = result.selectExpr("doc_id % 5 > 0", "base_failed", "kept")
    assert collect_rows(verdicts) == {
        (True, False, True): 80,
        (False, False, False): 20,
    }


@pytest.mark.parametrize("scale, shift", [(1, 0), (0.01, 0), (1, -5)])
def test_fitted_threshold_adapts_to_ratios_despite_label_noise(spark, scale, shift):
    # Every fifth document is synthetic low-quality text.
    texts = [
        generate_text(n, 300) if n % 5 else generate_text(n, 300).replace(" ", "## ")
        for n in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    ratios = fit_log_ratios(
        docs.filter("doc_id < 100 AND doc_id % 5 > 0"), docs, buckets=2000
    )
    ratios = [scale * ratio + shift for ratio in ratios]
    labels = [(n, int((n % 5 > 0) != (n in (0, 1)))) for n in range(100)]
    threshold = fit_min_log_ratio(
        docs, frame(spark, labels, "doc_id long, label int"), ratios
    )
    result = apply_quality_rules(docs.filter("doc_id >= 100"), ratios, threshold)
    verdicts = result.selectExpr("doc_id % 5 > 0", "kept")
    assert collect_rows(verdicts) == {(True, True): 80, (False, False): 20}


def test_uses_default_threshold_unless_both_classes_pass_base_rules(spark):
    docs = documents(
        spark,
        [(1, make_distinct_words(50)), (2, "short"), (3, make_distinct_words(60))],
    )
    labels = frame(spark, [(1, 1), (1, 0), (2, 0), (3, None)], "doc_id long, label int")
    assert fit_min_log_ratio(docs, labels, [0.0]) == DEFAULT_MIN_LOG_RATIO


def test_log_ratios_are_zero_without_trusted_text(spark):
    assert set(
        fit_log_ratios(documents(spark, []), documents(spark, [(1, "a b")]))
    ) == {0.0}
