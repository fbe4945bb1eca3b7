"""Encode a batch of texts to token ids with as few calls to a ``tokenizers`` tokenizer as possible."""

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from lotfolio.llm.arrays import to_binary_array, from_binary_array
from lotfolio.llm.texts import Texts
from lotfolio.llm.word_cache import (
    ID_TYPE,
    make_cached_encoder,
    encode_each,
    encode_spans,
)

_LATIN1_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = ".,;:!?#$%&*)"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN1_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = "\t\n\v\f\r ".join(
    [
        _LATIN1_LETTERS,
        *(f"Word{mark}" for mark in _PUNCTUATION),
        f"it's 42 end{_PUNCTUATION}",
    ]
)


def make_text_encoder(
    tokenizer: Tokenizer, cache: dict
) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns a batch's token ids, without special tokens, and the per-text offsets.

    If the tokenizer uses an end-of-word suffix, drops whitespace and splits letters from punctuation, each
    distinct word is encoded once and stored in ``cache``. Other tokenizers fall back to encoding whole texts.
    """

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def make_batch_encoder(encode: Callable[[str], list[int]]) -> Callable:
        return lambda values: encode_each(
            values, lambda value: encode(value.decode(errors="replace"))
        )

    if (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and tokenizer.normalizer
        and tokenizer.pre_tokenizer
    ):
        encode_word = _make_word_encoder(tokenizer, encode_text)
        if [
            token for word in _PROBE_TEXT.split() for token in encode_word(word)
        ] == encode_text(_PROBE_TEXT):
            return lambda texts: encode_spans(
                texts.words(),
                make_cached_encoder(make_batch_encoder(encode_word), cache),
            )
    return lambda texts: from_binary_array(
        make_batch_encoder(encode_text)(to_binary_array(texts.data, texts.offsets)),
        ID_TYPE,
    )


def _make_word_encoder(
    tokenizer: Tokenizer, encode_text: Callable[[str], list[int]]
) -> Callable[[str], list[int]]:
    """Build a single-word encoder with a fast path for Latin-1 words.

    Latin-1 letters are normalised independently, so a run of them can go straight to the tokenizer's model.
    """

    def normalise_letter(letter: str) -> str:
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(part for part, _ in parts)

    translation_table = {
        ord(letter): normalise_letter(letter) for letter in _LATIN1_LETTERS
    }
    tokenize = tokenizer.model.tokenize
    encode_suffix = lru_cache(1024)(encode_text)

    def encode_word(word: str) -> list[int]:
        if match := _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id for token in tokenize(match[1].translate(translation_table))
            ] + encode_suffix(match[2])
        return encode_text(word)

    return encode_word
