"""Speed up CLIP-style tokenizers without changing any token ids.

These tokenizers apply NFC normalization and lowercasing, then encode each run of letters, each
digit and each run of symbols separately, so ``Word, (word)`` is equivalent to ``word , ( word )``.
``settings`` are the parsed contents of a tokenizer file.
"""

import string
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewatch.llm import ragged

_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_END_OF_WORD_SUFFIX = "</w>"

# Lowercase Latin, Greek and Cyrillic letters. Any sequence of them is already NFC and lowercase.
_LOWERCASE_LETTERS = "".join(
    c for c in map(chr, range(0x500)) if unicodedata.category(c) == "Ll"
)

# Lowest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_MARK_BYTE = 0xCC


def _byte_table(values: dict[str, int]) -> bytes:
    by_byte = {ord(char): value for chars, value in values.items() for char in chars}
    return bytes(by_byte.get(byte, 0) for byte in range(256))


_LETTER, _DIGIT, _SYMBOL = 1, 2, 4
_CHAR_CLASS_TABLE = _byte_table(
    {string.ascii_letters: _LETTER, string.digits: _DIGIT, string.punctuation: _SYMBOL}
)
# For each character, a bitmask of the character classes that always start a new token after it.
_SPLIT_MASK_TABLE = _byte_table(
    {
        string.ascii_letters: _DIGIT | _SYMBOL,
        string.digits: _LETTER | _DIGIT | _SYMBOL,
        string.punctuation.replace("'", ""): _LETTER | _DIGIT,
        "'": _DIGIT,
    }
)


def is_clip_compatible(settings: dict) -> bool:
    """Return whether this module's optimizations are valid for the tokenizer."""
    added_tokens = settings.get("added_tokens", [])
    return (
        (settings.get("normalizer") or {}).get("normalizers") == _CLIP_NORMALIZERS
        and (settings.get("pre_tokenizer") or {}).get("pretokenizers")
        == [_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER]
        and settings["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not any(
            token["normalized"] or token["content"].isalpha() for token in added_tokens
        )
    )


def normalize_texts(texts: list[bytes], added_tokens: list[str]) -> list[bytes]:
    """Lowercase A-Z and insert spaces at ASCII token boundaries to get fewer distinct words.

    Texts containing any of the ``added_tokens`` are left unchanged, since those match verbatim.
    """
    data = b"\n".join(texts)
    original = np.frombuffer(data, np.uint8)
    lowered = np.frombuffer(data.lower(), np.uint8).copy()
    # Some combining marks compose with a lowercase letter but not with its uppercase form.
    before_marks = np.flatnonzero(original[1:] >= _FIRST_COMBINING_MARK_BYTE)
    lowered[before_marks] = original[before_marks]

    char_classes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
    split_masks = np.frombuffer(data.translate(_SPLIT_MASK_TABLE), np.uint8)
    splits = np.flatnonzero((split_masks[:-1] & char_classes[1:]) != 0) + 1
    normalized = np.insert(lowered, splits, ord(" ")).tobytes()
    offsets = ragged.lengths_to_offsets([len(text) + 1 for text in texts])
    offsets += np.searchsorted(splits, offsets)

    lowered_tokens = [token.encode().lower() for token in added_tokens]
    return [
        (
            text
            if any(map(text.lower().__contains__, lowered_tokens))
            else normalized[start : end - 1]
        )
        for text, (start, end) in zip(texts, pairwise(offsets.tolist()))
    ]


def plain_word_mask(words: pa.LargeBinaryArray) -> pa.BooleanArray:
    """Flag plain words: runs of lowercase letters that need no normalization or splitting."""
    return pc.match_substring_regex(
        words.view(pa.large_string()), f"^[{_LOWERCASE_LETTERS}]+$"
    )


def plain_word_settings(settings: dict) -> dict:
    """Return the settings without the steps that space-separated plain words do not need."""
    pre_tokenizer = {
        "type": "Sequence",
        "pretokenizers": [{"type": "WhitespaceSplit"}, _BYTE_LEVEL_PRE_TOKENIZER],
    }
    return settings | {
        "normalizer": None,
        "pre_tokenizer": pre_tokenizer,
        "added_tokens": [],
    }


def end_of_word_mask(settings: dict) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that end a plain word."""
    vocabulary = settings["model"]["vocab"]
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(_END_OF_WORD_SUFFIX)
        ]
    ] = True
    return mask
