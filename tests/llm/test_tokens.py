import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewatch.llm import tokens
from platewatch.llm.id_cache import TokenIdCache
from tests.llm.corpora import documents

# Synthetic fragments covering edge cases in splitting, Unicode composition and lowercasing.
TEXT_FRAGMENTS = [*"aJsI19'.<|^ \n\0\x1céÉΣİя²日\xa0\u0301\u0307\u030c\u0338"]
TEXT_FRAGMENTS += [
    "'LL",
    "'re",
    "</w>",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "endoftext",
    "",
]


@pytest.fixture
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_same_ids_by_word(tokenizer_json, texts):
    decoded = [text.decode(errors="replace") for text in texts]
    baseline = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        decoded, add_special_tokens=False
    )
    by_word = tokens._get_encoder(tokenizer_json, True)(texts)
    for text, ids, expected in zip(texts, by_word, baseline, strict=True):
        assert np.frombuffer(ids, tokens.ID_TYPE).tolist() == expected.ids, text


def make_doubling_cache(capacity):
    """Return a cache that encodes each word by doubling it, and a list recording cache misses."""
    cache_misses = []

    def double_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([2 * word for word in words.to_pylist()], pa.large_binary())

    return TokenIdCache(double_words, capacity), cache_misses


def test_encodes_word_once_regardless_of_case_and_punctuation(
    spark, monkeypatch, tokenizer_file
):
    original_encode = tokens._encode
    encoded_texts = []

    def spy_encode(tokenizer, text):
        encoded_texts.append(text)
        return original_encode(tokenizer, text)

    def fake_text_function(spark, compute, result_type):
        compute([b"Kalomi kalomi, KALOMI.", b'("kalomi")'])
        compute([b"kalomi-kalomi kalomi7 Kalomi's"])
        return lambda text: F.lit(None).cast(result_type)

    monkeypatch.setattr(tokens, "_encode", spy_encode)
    monkeypatch.setattr(tokens, "text_function", fake_text_function)
    tokens.tokenize_into_pieces(
        documents(spark, []), str(tokenizer_file), 64, 1, by_word=True
    )
    assert b" ".join(encoded_texts).lower().count(b"kalomi") == 1


def test_per_word_encoding_matches_full_text_encoding(tokenizer_file):
    # The last two fragments are deliberately invalid UTF-8.
    fragments = [*map(str.encode, TEXT_FRAGMENTS), b"\xc3", b"\xff"]
    texts = [a + b + c for a in fragments for b in fragments for c in fragments]
    for batch in (texts, texts[:100], [b""], []):
        assert_same_ids_by_word(tokenizer_file.read_bytes(), batch)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config.update(normalizer=None),
        lambda config: config.update(pre_tokenizer={"type": "WhitespaceSplit"}),
        lambda config: config["added_tokens"][0].update(content="éa", normalized=True),
        lambda config: config["added_tokens"][0].update(content="oft"),
        lambda config: config["model"].update(
            vocab={"a": 0, "a</w>": 1, "s": 2}, merges=[]
        ),
    ],
    ids=["cased", "unsplit", "normalized_token", "token_in_word", "unknown_letters"],
)
def test_per_word_encoding_preserves_ids_across_tokenizer_configs(
    tokenizer_file, change
):
    config = json.loads(tokenizer_file.read_bytes())
    change(config)
    texts = [(a + b).encode() for a in TEXT_FRAGMENTS for b in TEXT_FRAGMENTS]
    assert_same_ids_by_word(json.dumps(config).encode(), texts)


@given(
    st.lists(st.sets(st.text("ab", min_size=1, max_size=4).map(str.encode), max_size=6))
)
@example(
    [{b"a" * 40}, {b"b" * 40}, {b"a" * 40, b"b" * 40}, {b"c" * 64}, {b"d" * 65}, {b"a"}]
)
def test_cache_returns_correct_ids_when_over_capacity(batches):
    cache, _ = make_doubling_cache(capacity=4)
    for words in map(sorted, batches):
        assert cache(words).to_pylist() == [2 * word for word in words]


def test_cache_stores_only_short_words_and_resets_when_full():
    cache, cache_misses = make_doubling_cache(capacity=2)
    long_word = b"x" * 65
    for word in (b"a", long_word, b"a", long_word, b"b", b"c", b"c", b"a"):
        cache([word])
    assert cache_misses == [b"a", long_word, long_word, b"b", b"c", b"a"]
