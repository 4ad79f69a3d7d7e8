"""Filter documents by count-based heuristics and their similarity to trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets. Documents are scored by the
log-likelihood ratio of two multinomials over those buckets, one fitted to the trusted texts and one
to the full corpus (as in Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Only native Spark expressions are used; no Python runs on the executors.
"""

import math
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import array_literal, with_column_once
from platewatch.operators.joins import join_lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fallback when there are no labels to fit a threshold. Set slightly below 0, the point at which a
# text is equally likely under both models.
DEFAULT_MIN_LOG_RATIO = -0.1
BUCKETS = 10_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BIGRAM_HASH_MULTIPLIER = 1_000_003_157
_BIN_WIDTH = 2**-14


def fit_log_ratios(
    trusted: DataFrame,
    corpus: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = 1.0,
) -> list[float]:
    """Return the log ratio of each bucket's probability in ``trusted`` to that in ``corpus``.

    N-grams are counted over the ``text`` of every row in both inputs. Trusted counts are smoothed
    towards the corpus distribution with ``smoothing`` pseudo-counts per bucket, so the log ratios
    stay near 0 when there is little trusted text and equal 0 when there is none.
    """
    corpus_counts = [count + 0.5 for count in _bucket_counts(corpus, buckets)]
    trusted_counts = _bucket_counts(trusted, buckets)
    corpus_total = sum(corpus_counts)
    prior = smoothing * buckets
    trusted_total = sum(trusted_counts) + prior
    return [
        math.log((trusted_count * corpus_total / corpus_count + prior) / trusted_total)
        for trusted_count, corpus_count in zip(trusted_counts, corpus_counts)
    ]


def fit_min_log_ratio(
    docs: DataFrame, labels: DataFrame, log_ratios: list[float]
) -> float:
    """Return the ``apply_quality_rules`` threshold that minimizes errors on labelled documents.

    The gap between junk and good text depends on the corpus and its size, so no fixed threshold
    works everywhere. ``labels`` has ``doc_id`` and ``label``: 1 for good, 0 for junk. An id with
    conflicting labels counts as good.

    Labelled rows that pass the base rules are binned by log ratio. Candidate thresholds lie midway
    between consecutive non-empty bins, and ties resolve to the lowest. Returns
    ``DEFAULT_MIN_LOG_RATIO`` unless both classes are present among those rows.
    """
    label = F.col("label")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    labelled = join_lookup(docs.select("doc_id", "text"), doc_labels, ["doc_id"])
    passing = _evaluate_rules(labelled, "label", log_ratios, -math.inf).filter(
        ~F.col("base_failed")
    )
    by_bin = passing.groupBy(F.floor(F.col("log_ratio") / _BIN_WIDTH).alias("bin"))
    counts = by_bin.agg(
        F.count_if(label == 1).alias("good"), F.count_if(label == 0).alias("junk")
    )
    bins = sorted(counts.collect())
    if not (any(row.good for row in bins) and any(row.junk for row in bins)):
        return DEFAULT_MIN_LOG_RATIO
    midpoints = (
        (low.bin + 1 + high.bin) / 2 * _BIN_WIDTH for low, high in pairwise(bins)
    )
    total_junk = sum(row.junk for row in bins)
    error_counts = accumulate((row.good - row.junk for row in bins), initial=total_junk)
    return min(zip(error_counts, [-math.inf, *midpoints, math.inf], strict=True))[1]


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: list[float],
    min_log_ratio: float = DEFAULT_MIN_LOG_RATIO,
) -> DataFrame:
    """Return ``doc_id`` and the following quality metrics and flags for each row:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` % repeated words;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's unigrams and bigrams;
    - ``kept``: not ``base_failed``, and ``log_ratio >= min_log_ratio`` (see ``fit_min_log_ratio``).

    Words are split on ASCII whitespace. Null and empty texts get 0 for every metric and fail; long
    texts are not truncated. Each row is evaluated independently, regardless of its id. Other
    columns are not read, and empty input produces an empty result. No shuffle is required.
    """
    return _evaluate_rules(docs, "doc_id", log_ratios, min_log_ratio)


def _evaluate_rules(
    docs: DataFrame, key: str, log_ratios: list[float], min_log_ratio: float
) -> DataFrame:
    text, words = F.col("text"), F.col("words")
    df = _with_words(docs.select(key, "text"))
    df = with_column_once(df, "hashes", F.transform(words, lambda word: F.hash(word)))
    df = with_column_once(
        df, "lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD_PATTERN))
    )
    metrics = _with_repeated_word_count(df).select(
        key,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        _mean_log_ratio(F.col("hashes"), log_ratios).alias("log_ratio"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    is_kept = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    cols = metrics.drop("log_ratio").columns
    return metrics.select(
        *cols, base_failed.alias("base_failed"), is_kept.alias("kept"), "log_ratio"
    )


def _with_words(df: DataFrame) -> DataFrame:
    df = df.withColumn("text", F.coalesce("text", F.lit("")))
    # Splitting on a single literal character is much faster than regex-matching every word.
    parts = F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " ")
    return with_column_once(df, "words", F.array_remove(parts, ""))


def _ngram_buckets(
    word_hash: Column, next_hash: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a word's unigram and bigram buckets. The bigram bucket is null for the last word."""
    bigram_hash = word_hash.cast("long") * _BIGRAM_HASH_MULTIPLIER + next_hash
    return F.pmod(word_hash, F.lit(buckets)), F.pmod(bigram_hash, F.lit(buckets)).cast(
        "int"
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    """Count n-grams per bucket. With partial aggregation, each task shuffles one row per bucket."""
    next_words = F.slice("words", 2, F.size("words")).alias("following")
    pairs = _with_words(docs.select("text")).select(
        F.inline(F.arrays_zip("words", next_words))
    )
    bucket_ids = F.array(
        *_ngram_buckets(F.hash("words"), _hash_or_null("following"), buckets)
    )
    counts = dict(
        pairs.select(F.explode(bucket_ids).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _hash_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name).isNotNull(), F.hash(col_name))


def _mean_log_ratio(hashes: Column, log_ratios: list[float]) -> Column:
    lookup_table = array_literal(log_ratios, "array<double>")

    def score_ngrams(word_hash: Column, index: Column) -> Column:
        unigram, bigram = _ngram_buckets(
            word_hash, F.get(hashes, index + 1), len(log_ratios)
        )
        return F.get(lookup_table, unigram) + F.coalesce(
            F.get(lookup_table, bigram), F.lit(0.0)
        )

    total = F.aggregate(
        F.transform(hashes, score_ngrams), F.lit(0.0), lambda acc, x: acc + x
    )
    return total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by a repeated trigram.

    Trigrams are sorted so that duplicates become adjacent. They are first sorted as integer keys,
    with the hash in the high bits and the start offset in the low bits. Only the few with a
    repeated hash are then sorted as strings, which rules out collisions and makes the count exact.
    """
    words, hashes, keys, entries = map(F.col, ("words", "hashes", "keys", "entries"))

    def encode_key(first_hash: Column, start: Column) -> Column:
        trigram_hash = F.hash(
            first_hash, F.get(hashes, start + 1), F.get(hashes, start + 2)
        )
        return F.shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(start)

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            key.bitwiseXOR(F.get(keys, index + offset)) for offset in (-1, 1)
        )
        return (F.shiftright(prev_xor, 32) == 0) | (F.shiftright(next_xor, 32) == 0)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        trigram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(3))
        )
        return F.struct(trigram.alias("run"), start.alias("start"))

    def is_repeated(entry: Column, index: Column) -> Column:
        prev_trigram, next_trigram = (
            F.get(entries, index + offset)["run"] for offset in (-1, 1)
        )
        return (entry["run"] == prev_trigram) | (entry["run"] == next_trigram)

    first_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    # Give each sort its own step so it uses codegen; in a step with lambdas it is interpreted.
    for col_name, expr in [
        ("unsorted_keys", F.transform(first_hashes, encode_key)),
        ("keys", F.sort_array("unsorted_keys")),
        (
            "unsorted_entries",
            F.transform(F.filter(keys, has_duplicate_hash), decode_key),
        ),
        ("entries", F.sort_array("unsorted_entries")),
    ]:
        df = with_column_once(df, col_name, expr)
    starts = F.filter(entries, is_repeated)["start"]
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return df.withColumn(
        "n_repeat_words", F.size(F.array_distinct(positions)).cast("long")
    )
