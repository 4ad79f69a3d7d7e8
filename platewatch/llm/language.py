"""Identify the language of web pages by combining four signals with Bayes' rule.

    P(language | page) ~ P(text | language) P(declared | language) P(suffix | language)
                         P(language | host)

The host prior is estimated from the input pages. Page-level posteriors are summed per host, site,
suffix and corpus, and each level is smoothed towards its parent. The text likelihood dominates for
long pages, while short or empty pages fall back on their markup and on related pages.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm import ragged
from platewatch.llm.language_model import LanguageModel
from platewatch.llm.urls import extract_host
from platewatch.llm.words import text_function
from platewatch.operators.execution import array_literal, materialize
from platewatch.operators.joins import join_lookup

# Country-code TLDs that have one dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Matches HTML comments, non-content elements, remaining tags and character references.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|nav|footer|aside)[\s>].*?(?:</\1\s*>|\z)"
    r"|<[^<>]*+>"
    r"|&#?\w++;"
)
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
# Matches the last two labels of a host, or the last three for suffixes such as co.uk.
_SITE_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)\z"
)
# Ordered from least to most specific.
_DOMAIN_LEVELS = ("suffix", "site", "host")


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    declared_odds: float = 20.0,
    suffix_odds: float = 5.0,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return ``page_id``, the predicted ``language`` and its posterior ``probability`` per row.

    The output also includes ``host`` and the individual predictions from the text, markup and host
    prior: ``text_language``, ``declared_language`` and ``host_language``. ``declared_odds`` and
    ``suffix_odds`` are the likelihood ratios for the declared language and the country-code TLD.
    Each level's prior contributes a pseudocount of ``smoothing`` pages to the level below, and each
    page is excluded from its own prior. Ties are broken by the model's language order.

    Null, empty or unknown-language signals are ignored, so a page with no signals falls back on the
    corpus prior. Pages are never truncated. Each row is scored and counted once, regardless of its
    id. Only ``page_id``, ``url`` and ``html`` are read; empty input yields an empty result.
    """
    languages = F.lit(model.languages)
    n_languages = len(model.languages)
    page_posteriors = materialize(
        _compute_page_posteriors(pages, model, declared_odds, suffix_odds)
    )

    def sum_elementwise(col_name: str) -> Column:
        # Decimal sums are exact, so the result does not depend on task completion order.
        sums = (
            F.sum(F.col(col_name)[index].cast("decimal(24,9)"))
            for index in range(n_languages)
        )
        return F.array(*sums).cast("array<double>")

    hosts = materialize(
        page_posteriors.groupBy("host").agg(
            sum_elementwise("belief").alias("host_votes")
        )
    )
    corpus_votes = F.lit(
        [vote or 0.0 for vote in hosts.select(sum_elementwise("host_votes")).first()[0]]
    )
    suffix = _top_level_domain(F.col("host"))
    site = F.regexp_extract("host", _SITE_DOMAIN_PATTERN, 0)
    votes = hosts = hosts.filter("host <> ''").withColumns(
        {"suffix": suffix, "site": site}
    )
    for level in ("site", "suffix"):
        level_votes = hosts.groupBy(level).agg(
            sum_elementwise("host_votes").alias(f"{level}_votes")
        )
        votes = join_lookup(votes, level_votes, [level])

    def update_prior(prior: Column, group_votes: Column) -> Column:
        leave_one_out_votes = F.zip_with(
            F.coalesce(group_votes, "belief"), "belief", lambda a, b: F.abs(a - b)
        )
        return _normalize_weights(
            F.zip_with(leave_one_out_votes, prior, lambda vote, p: vote + smoothing * p)
        )

    vote_cols = [corpus_votes, *(F.col(f"{level}_votes") for level in _DOMAIN_LEVELS)]
    scored_pages = (
        join_lookup(page_posteriors, votes.drop("site", "suffix"), ["host"], "left")
        .withColumn(
            "prior",
            reduce(update_prior, vote_cols, F.lit([1 / n_languages] * n_languages)),
        )
        .withColumn(
            "posterior",
            _normalize_weights(F.zip_with("prior", "belief", lambda p, b: p * b)),
        )
    )

    def argmax_language(col_name: str) -> Column:
        return F.get(
            languages, F.array_position(col_name, F.array_max(col_name)).cast("int") - 1
        )

    return scored_pages.select(
        "page_id",
        argmax_language("posterior").alias("language"),
        F.array_max("posterior").alias("probability"),
        "host",
        argmax_language("likelihoods").alias("text_language"),
        "declared_language",
        argmax_language("prior").alias("host_language"),
    )


def _compute_page_posteriors(
    pages: DataFrame, model: LanguageModel, declared_odds: float, suffix_odds: float
) -> DataFrame:
    """Compute each page's language posterior (``belief``) from its text, markup and TLD."""
    host = F.regexp_replace(extract_host(F.col("url")), r"^.*@|\.?(:\d*)?\z", "")
    declared_language = F.nullif(
        F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)), F.lit("")
    )
    features = pages.select(
        "page_id",
        host.alias("host"),
        declared_language.alias("declared_language"),
        _text_likelihoods(
            pages, model, F.regexp_replace("html", _BOILERPLATE_PATTERN, " ")
        ).alias("likelihoods"),
    )
    language_by_suffix = {
        suffix: language
        for language, suffixes in SUFFIXES_BY_LANGUAGE.items()
        for suffix in suffixes
    }
    suffix_language = F.try_element_at(
        array_literal(language_by_suffix, "map<string,string>"),
        _top_level_domain(F.col("host")),
    )

    def score_language(language: Column, index: Column) -> Column:
        return (
            F.coalesce(F.get("likelihoods", index), F.lit(1.0))
            * F.when(language == F.col("declared_language"), declared_odds).otherwise(
                1.0
            )
            * F.when(language == suffix_language, suffix_odds).otherwise(1.0)
        )

    return features.withColumn(
        "belief",
        _normalize_weights(F.transform(F.lit(model.languages), score_language)),
    )


def _text_likelihoods(pages: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Return per-language likelihoods relative to the maximum, or null for text without letters.

    Trigrams overlap and words repeat, so n trigrams are treated as only sqrt(n) observations.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def compute_likelihoods(batch: list[bytes]) -> pa.Array:
        log_likelihoods, counts = broadcast_model.value.log_likelihoods(batch)
        tempered = (log_likelihoods - log_likelihoods.max(1, keepdims=True)) / np.sqrt(
            np.maximum(counts, 1)
        )[:, None]
        offsets = np.arange(len(batch) + 1) * log_likelihoods.shape[1]
        return ragged.to_list_array(
            offsets, np.exp(tempered).ravel(), is_null=counts == 0
        )

    return text_function(pages.sparkSession, compute_likelihoods, "array<double>")(text)


def _top_level_domain(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return F.transform(values, lambda value: value / total)

        return F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + value, divide_by_total
        )

    # Binding ``weights`` to a lambda argument evaluates it once, even though it is used twice.
    return F.transform(F.array(weights), normalize)[0]
