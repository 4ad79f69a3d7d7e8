"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewatch.llm import ragged, word_forms
from platewatch.llm.id_cache import TokenIdCache
from platewatch.llm.words import Words, to_bytes_list, text_function

# Token ids are packed into a binary column as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 100
_SEPARATOR = "^"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document piece.

    Each text is encoded in full without adding special tokens, then ``eos_id`` is appended.
    Documents longer than ``capacity`` tokens are split into pieces of that size; only the last may
    be shorter. ``start`` is the piece's token offset within its document.

    Set ``by_word`` if the tokenizer discards whitespace and never uses context across it. Each
    distinct word is then encoded once, giving the same ids several times faster. If the tokenizer
    allows it, words that differ only in case or surrounding punctuation share a cache entry.

    A null or empty text encodes to just ``eos_id``. Every row produces pieces regardless of its id.
    Only ``doc_id`` and ``text`` are read, and empty input produces an empty result. The tokenizer
    file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    bytes_per_piece = capacity * ID_TYPE.itemsize

    def tokenize_batch(batch: list[bytes]) -> pa.Array:
        encoded_docs = (
            ids + eos_bytes for ids in _get_encoder(definition.value, by_word)(batch)
        )
        pieces = [
            [
                ids[start : start + bytes_per_piece]
                for start in range(0, len(ids), bytes_per_piece)
            ]
            for ids in encoded_docs
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces_col = text_function(docs.sparkSession, tokenize_batch, "array<binary>")(
        "text"
    )
    return docs.select("doc_id", F.posexplode(pieces_col).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


@lru_cache(maxsize=1)
def _get_encoder(
    definition: bytes, by_word: bool
) -> Callable[[list[bytes]], list[bytes]]:
    """Return a text-to-ids encoder. Each worker reuses it, and its word cache, across tasks."""
    tokenizer = _load_tokenizer(definition)
    if not by_word:
        return partial(_encode_each, tokenizer)
    settings = json.loads(definition)
    encode_words = partial(_encode_words, tokenizer)
    if not word_forms.is_clip_compatible(settings):
        return partial(_encode_by_word, TokenIdCache(encode_words))
    plain_tokenizer = _load_tokenizer(
        json.dumps(word_forms.plain_word_settings(settings)).encode()
    )
    encode_plain = partial(
        _encode_plain, plain_tokenizer, word_forms.end_of_word_mask(settings)
    )
    cache = TokenIdCache(partial(_encode_by_form, encode_plain, encode_words))
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return lambda texts: _encode_by_word(
        cache, word_forms.normalize_texts(texts, added_tokens)
    )


def _load_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    texts = [text.decode(errors="replace")]
    [encoding] = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _encode_each(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    return [_encode(tokenizer, text).tobytes() for text in texts]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Like ``_encode_each``, but join words with a separator to encode each batch in one call."""
    separator_ids = _encode(tokenizer, _SEPARATOR.encode())
    encoded = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = to_bytes_list(words[start : start + _WORDS_PER_CALL])
        ids = _encode(tokenizer, f" {_SEPARATOR} ".encode().join(batch))
        separator_positions = (
            np.flatnonzero(ids == separator_ids).tolist()
            if len(separator_ids) == 1
            else []
        )
        if len(separator_positions) == len(batch) - 1:
            encoded += [
                ids[pos + 1 : end].tobytes()
                for pos, end in pairwise([-1, *separator_positions, None])
            ]
        else:
            encoded += _encode_each(tokenizer, batch)
    return pa.array(encoded, pa.large_binary())


def _encode_plain(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: pa.Array
) -> pa.Array:
    """Like ``_encode_words``, but split on end-of-word tokens instead of a separator."""
    batch_starts = range(0, len(words), _WORDS_PER_CALL)
    batches = [
        b" ".join(to_bytes_list(words[start : start + _WORDS_PER_CALL]))
        for start in batch_starts
    ]
    ids = b"".join(_encode_each(tokenizer, batches))
    end_offsets = np.flatnonzero(ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
    if len(end_offsets) != len(words):
        return pa.array(
            _encode_each(tokenizer, to_bytes_list(words)), pa.large_binary()
        )
    buffers = [
        None,
        pa.py_buffer(np.append(0, end_offsets) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _encode_by_form(
    encode_plain: Callable, encode_others: Callable, words: pa.Array
) -> pa.Array:
    plain_mask = word_forms.plain_word_mask(words)
    other_mask = pc.invert(plain_mask)
    ids = pc.replace_with_mask(
        words, plain_mask, encode_plain(words.filter(plain_mask))
    )
    return pc.replace_with_mask(
        ids, other_mask, encode_others(words.filter(other_mask))
    )


def _encode_by_word(known: TokenIdCache, texts: list[bytes]) -> list[bytes]:
    words = Words(texts, lower=False)
    vocabulary, codes = words.encoded()
    ids = known(vocabulary).take(codes)
    return to_bytes_list(
        pc.binary_join(
            ragged.to_list_array(words.bounds, ids), pa.scalar(b"", ids.type)
        )
    )
