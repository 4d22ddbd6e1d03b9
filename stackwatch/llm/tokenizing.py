"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stackwatch.llm.batches import (
    WHITESPACE_BYTES,
    Words,
    build_translation_table,
    join_texts,
)

# Tokenizer pipeline steps that keep a word's token ids independent of the surrounding text.
_CONTEXT_FREE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_CASE_SENSITIVE_ALPHABET = build_translation_table(WHITESPACE_BYTES, lower_case=False)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_MAX_REMEMBERED_WORDS = 340_000
_MAX_REMEMBERED_BYTES = 32


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer config shows that words are encoded independently, each distinct word is tokenized once
    and its ids are cached, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_type = (
            "H" if max(self._tokenizer.get_vocab().values()) < 2**16 else "I"
        )
        self.word_by_word = _encodes_words_independently(json.loads(definition))
        self._spellings = (
            _build_letter_normalization_map(self._tokenizer)
            if self.word_by_word
            else {}
        )
        self._plain_word = re.compile(
            f"[{''.join(map(chr, self._spellings))}]+" if self._spellings else "(?!)"
        )
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.word_by_word:
            words = Words.of(
                _separate_punctuation(join_texts(texts)), _CASE_SENSITIVE_ALPHABET
            )
            get_cached = self._remembered.get
            distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
            encoded_words = [
                get_cached(word) or self._encode_word(word) for word in distinct_words
            ]
            segments = pa.array(encoded_words, pa.large_binary()).take(words.codes)
            bounds = words.bounds
        else:
            segments = pa.array(
                [self._encode_text(text) for text in texts.to_pylist()],
                pa.large_binary(),
            )
            bounds = np.arange(len(texts) + 1)
        _, offsets_buffer, data_buffer = segments.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[bounds]
            // np.dtype(self._id_type).itemsize
        )
        return np.frombuffer(data_buffer, self._id_type, offsets[-1]), offsets

    def _encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array(self._id_type, encoding.ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        if self._plain_word.fullmatch(text := word.decode()):
            tokens = self._model.tokenize(text.translate(self._spellings))
            ids = array(self._id_type, [token.id for token in tokens]).tobytes()
        else:
            ids = self._encode_text(text)
        if (
            len(word) <= _MAX_REMEMBERED_BYTES
            and len(self._remembered) < _MAX_REMEMBERED_WORDS
        ):
            self._remembered[word] = ids
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _encodes_words_independently(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in _CONTEXT_FREE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not config["model"].get("dropout")
        and not any(token["single_word"] for token in config["added_tokens"])
        and all(
            re.fullmatch(r"[<\[][^\s.,]*", token["content"])
            for token in config["added_tokens"]
        )
    )


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters that do not split a word to their normalized form. Words of these letters go straight to the model."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letter_forms = {letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
    return {
        ord(letter): form
        for letter, form in letter_forms.items()
        if pre_tokenize(f"x{letter}x") == [f"x{form}x"]
    }


def _separate_punctuation(data: bytes) -> bytes:
    """Insert a space between an ASCII letter and a following period or comma. The pre-tokenizer splits there anyway."""
    codes = np.frombuffer(data, np.uint8)
    punct_indices = np.flatnonzero((codes == ord(".")) | (codes == ord(",")))
    prev_lower = codes[punct_indices - 1] | 0x20
    return np.insert(
        codes,
        punct_indices[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ord(" "),
    ).tobytes()
