"""Tests for language identification, using two synthetic languages with real language codes."""

from collections import Counter

import pytest

from platewatch.llm.language import identify_languages
from platewatch.llm.language_model import fit_language_model
from tests.helpers import LARGE_DATA_CONF, settings
from tests.llm.corpora import documents, generate_text

SYLLABLES = {
    "de": ("sch", "ung", "ä", "ei", "en", "tz"),
    "en": ("th", "ing", "ly", "wh", "en", "ou"),
}
PAGES_SCHEMA = "page_id long, url string, html string"


def generate_language_text(language, seed, num_words=60):
    return generate_text(seed, num_words, SYLLABLES[language])


HIDDEN_TEXT = generate_language_text("de", 1, 300)
# Each case is (URL, HTML, expected language).
CASES = {
    "text outweighs the rest": (
        "http://a.blatt.de/",
        f"<html lang=de>{generate_language_text('en', 1)}",
        "en",
    ),
    "markup decides without text": (
        "http://new.org/",
        "<HTML a=b Lang='DE-at'> 12 </html>",
        "de",
    ),
    "suffix decides without markup": ("http://user@NEU.at:80/", "", "de"),
    "host decides without suffix": ("http://de.both.com/", None, "de"),
    "host outweighs its site": ("http://en.both.com/", None, "en"),
    "a new host follows its site": ("http://new.both.com/", None, "de"),
    "a new site follows its suffix": ("http://new.info/", None, "de"),
    "no evidence follows the corpus": (None, None, "en"),
    "an unknown declaration is ignored": ("nonsense", '<html lang="xx">', "en"),
    "only prose counts": (
        None,
        f"<script>{HIDDEN_TEXT}</script><p title='{HIDDEN_TEXT}'>{generate_language_text('en', 2, 20)}<!-- > {HIDDEN_TEXT}",
        "en",
    ),
    "long pages count whole": (
        None,
        f"{generate_language_text('en', 3, 9000)} {generate_language_text('de', 3, 200_000)}",
        "de",
    ),
}
# About 90% of pages are English, so evidence for another language must outweigh 9:1 prior odds.
NEIGHBOURS = {
    "a.blatt.de": ("de", 20),
    "de.both.com": ("de", 60),
    "en.both.com": ("en", 20),
    "old.info": ("de", 20),
    "large.com": ("en", 900),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang.upper(), generate_language_text(lang, seed))
        for lang in SYLLABLES
        for seed in range(10, 40)
    ]
    edge_case_rows = [
        (None, "no language"),
        ("", "none"),
        ("en", None),
        ("en", ""),
        ("fr", None),
    ]
    return fit_language_model(
        documents(spark, rows + edge_case_rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def results(spark, model):
    rows = [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(CASES.values())
    ]
    for host, (language, num_pages) in NEIGHBOURS.items():
        rows += [
            (None, f"https://{host}/", generate_language_text(language, host))
        ] * num_pages
    with settings(spark, LARGE_DATA_CONF):
        return identify_languages(
            documents(spark, rows, PAGES_SCHEMA), model, suffix_odds=15
        ).collect()


def test_model_identifies_language_of_unseen_short_texts(model):
    assert model.languages == ["de", "en"]
    texts = [
        generate_language_text(lang, seed, 5).encode()
        for lang in model.languages
        for seed in range(50, 80)
    ]
    assert (
        model.log_likelihoods(texts)[0].argmax(axis=1).tolist() == [0] * 30 + [1] * 30
    )


@pytest.mark.parametrize("number, case", list(enumerate(CASES)))
def test_predicts_language_from_available_signals(results, number, case):
    [row] = [row for row in results if row.page_id == number]
    assert row.language == CASES[case][2] and 0.5 < row.probability <= 1


def test_classifies_every_duplicate_row_with_null_id(results):
    counts = Counter((row.host, row.language) for row in results if row.page_id is None)
    assert counts == {
        (host, language): num_pages
        for host, (language, num_pages) in NEIGHBOURS.items()
    }


def test_page_is_excluded_from_its_own_prior(spark, model):
    page_df = documents(spark, [(1, "http://a.de/", '<html lang="en">')], PAGES_SCHEMA)
    [row] = identify_languages(page_df, model, declared_odds=6, suffix_odds=2).collect()
    assert (row.language, row.text_language, row.declared_language) == (
        "en",
        None,
        "en",
    )
    assert row.probability == pytest.approx(6 / (6 + 2))
