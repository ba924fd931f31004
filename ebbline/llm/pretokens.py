"""Pre-tokenization: split texts into the words within which BPE merges are applied."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbline.llm.arrays import byte_view, list_array, list_view, lengths_to_offsets
from ebbline.llm.merges import ADDED_TOKEN_MARK, token_bytes
from ebbline.llm.words import Words, split_texts_at

# Latin-1 and Cyrillic letters, whose categories and lowercasing are stable across Unicode versions.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"
_SENTENCE_PUNCTUATION = ".,;:!?"
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Configs of the two common tokenizer families: one keeps each word's leading space, and the
# other lowercases words and drops the whitespace between them.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACED_WORDS = {"normalizer": None, "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True}}
_LOWER_CASE_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}


class WordSplitter:
    """Applies a tokenizer file's added tokens, normaliser and pre-tokenizer.

    The two common tokenizer families use a fast path: texts are first split into chunks at
    guaranteed word boundaries, after which most chunks are already plain words. The ``tokenizers``
    library handles the remaining chunks, and the full texts for any other family.
    """

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        if any(
            t[flag]
            for t in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported."
            )
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            raise ValueError(
                "Added tokens that are matched after normalising are not supported."
            )
        token_texts = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(f"({'|'.join(map(re.escape, token_texts)) or '(?!)'})")

        pipeline_config = {key: config[key] for key in _SPACED_WORDS}
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(pipeline_config | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._lowers = pipeline_config == _LOWER_CASE_WORDS
        preserves_added_tokens = set("".join(token_texts)).isdisjoint(
            f" \n{_SENTENCE_PUNCTUATION}"
        )
        self._cuts = (
            self._lowers or pipeline_config == _SPACED_WORDS
        ) and preserves_added_tokens

        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._is_mark = _byte_mask(_SENTENCE_PUNCTUATION.encode())
        first_bytes = b"".join(text.encode()[:1] for text in token_texts)
        self._begins_word = ~_byte_mask(
            bytes(range(0x21)) + _UNICODE_SPACE_LEAD_BYTES + first_bytes
        )

    def split(self, texts: pa.Array) -> Words:
        """Split texts into words as bytes. ``distinct`` may contain a few duplicates."""
        data, offsets = byte_view(texts)
        chunks = split_texts_at(
            data, offsets, self._sure_cuts(data, offsets) if self._cuts else []
        )
        is_plain = (
            np.asarray(pc.match_substring_regex(chunks.distinct, _PLAIN_WORD))
            & self._cuts
        )
        plain_words = chunks.distinct.filter(is_plain)
        if self._lowers:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))

        word_lists = [
            self._words(chunk)
            for chunk in chunks.distinct.filter(~is_plain).to_pylist()
        ]
        other_words = pc.dictionary_encode(
            pa.array(word_lists, pa.list_(pa.large_binary())).flatten()
        )
        word_counts = np.ones(len(is_plain), np.int64)
        word_counts[~is_plain] = [len(words) for words in word_lists]
        is_plain_word = np.repeat(is_plain, word_counts)
        codes = np.cumsum(is_plain_word, dtype=np.int32) - 1
        codes[~is_plain_word] = other_words.indices.to_numpy() + len(plain_words)
        return Words(
            pa.concat_arrays(
                [plain_words.cast(pa.large_binary()), other_words.dictionary]
            ),
            *list_view(
                chunks.expand(list_array(codes, lengths_to_offsets(word_counts)))
            ),
        )

    def _sure_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed word boundaries.

        These fall before the last character of a whitespace run, also after it if it is a newline,
        and between a letter and sentence punctuation.
        """
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[
            self._begins_word[data[spaces + 1]] & ~np.isin(spaces + 1, offsets)
        ]
        pre_punct = np.flatnonzero(self._is_mark[data[1:]])
        newlines = spaces[data[spaces] == ord("\n")]
        return np.concatenate(
            [spaces, newlines + 1, pre_punct[self._is_letter[data[pre_punct]]] + 1]
        )

    def _words(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append(ADDED_TOKEN_MARK + part.encode())
            elif part:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    token_bytes(w)
                    for w, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return words


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
