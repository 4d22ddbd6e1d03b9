"""Encode the same texts with two tokenizers, tracking the bytes that each token represents."""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stackwatch.llm.batches import counts_to_offsets

_SPACE, _SPACE_MARK = ord(" "), "▁"
# A byte-level vocabulary maps these bytes to the same code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {
    chr(code): byte
    for code, byte in [
        *zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES),
        *zip(count(256), _NON_PRINTABLE_BYTES),
    ]
}
# In UTF-8, every whitespace or control character starts with one of these bytes.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]
)
_MAX_REMEMBERED_WORDS = 450_000
_MAX_REMEMBERED_BYTES = 32
_WORDS_PER_CALL = 2000


class ByteLevelTokenizer:
    """Wraps a byte-level tokenizer from the ``tokenizers`` library. Special tokens are encoded as plain text."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        self.spellings = [self._decoded(token or "") for token in tokens]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.splits_at_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (config.get("normalizer") or config["model"].get("dropout"))
            and all(token["special"] for token in config["added_tokens"])
        )

    @staticmethod
    def _decoded(token: str) -> bytes:
        return (
            bytes(map(_CHAR_TO_BYTE.get, token))
            if _CHAR_TO_BYTE.keys() >= set(token)
            else token.encode()
        )

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


class SentencePieceTokenizer:
    """Wraps a SentencePiece model. The model adds its own prefix space, so ``encode`` strips the one in the input."""

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(model.get_piece_size())
        ]
        self.spellings = [
            bytes.fromhex(piece[3:-1]) if model.is_byte(piece_id) else piece.encode()
            for piece_id, piece in enumerate(pieces)
        ]
        self.splits_at_words = not any(re.search("[^ ] ", piece) for piece in pieces)

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in prefixed_texts], num_threads=1)


@dataclass(frozen=True)
class TokenBatch:
    """Token IDs and byte lengths for a batch of texts. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    ids: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class TokenizerPair:
    """Encodes texts with two tokenizers (byte-level or SentencePiece), adding a prefix space to each text.

    If neither tokenizer has tokens that can cross a word boundary, words are encoded individually and cached.
    """

    def __init__(self, first: bytes, second: bytes):
        tokenizer_classes = [
            (
                ByteLevelTokenizer
                if definition.lstrip().startswith(b"{")
                else SentencePieceTokenizer
            )
            for definition in (first, second)
        ]
        self._tokenizers = [
            tokenizer_cls(definition)
            for tokenizer_cls, definition in zip(tokenizer_classes, (first, second))
        ]
        self._spellings = [
            pa.array(tokenizer.spellings, pa.large_binary())
            for tokenizer in self._tokenizers
        ]
        self._lengths = [
            pc.binary_length(vocab_bytes).to_numpy() for vocab_bytes in self._spellings
        ]
        self.sizes = [len(vocab_bytes) for vocab_bytes in self._spellings]
        self.word_by_word = all(
            tokenizer.splits_at_words for tokenizer in self._tokenizers
        )
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Return one token batch per tokenizer.

        A text has no tokens if it is empty or if either tokenizer fails to round-trip it.
        """
        words, word_bounds = self._words(texts)
        dict_array = words.dictionary_encode()
        packed_ids = self._ids_of(dict_array.dictionary)
        codes = dict_array.indices.to_numpy()
        is_lossy = (
            np.diff(
                counts_to_offsets(
                    (pc.binary_length(packed_ids).to_numpy() == 0)[codes]
                )[word_bounds]
            )
            > 0
        )
        n_words = np.diff(word_bounds)
        _, offsets, data = packed_ids.take(
            codes[np.repeat(~is_lossy, n_words)]
        ).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[counts_to_offsets(n_words * ~is_lossy)]
            // 4
        )
        all_ids = np.frombuffer(data or b"", np.int32, bounds[-1])
        first_indices = np.flatnonzero(all_ids >= 0)
        second_indices = np.flatnonzero(all_ids < 0)
        return tuple(
            TokenBatch(ids, lengths.take(ids), np.searchsorted(indices, bounds))
            for ids, lengths, indices in zip(
                (all_ids.take(first_indices), ~all_ids.take(second_indices)),
                self._lengths,
                (first_indices, second_indices),
            )
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments that can be encoded independently, each with its leading space.

        Returns the segments and the index of each text's first segment.
        """
        prefixed_texts = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        bounds = counts_to_offsets(np.fromiter(map(len, prefixed_texts), np.int64))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.word_by_word:
            spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
            is_boundary[spaces] = (data[spaces - 1] != _SPACE) & ~_MAY_BE_WHITESPACE[
                data[spaces + 1]
            ]
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return words, np.searchsorted(offsets, bounds)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._encode_words(distinct_words.take(indices))
            ):
                packed_ids[index] = ids
                if (
                    len(self._remembered) < _MAX_REMEMBERED_WORDS
                    and len(words[index]) <= _MAX_REMEMBERED_BYTES
                ):
                    self._remembered[words[index]] = ids
        return pa.array(packed_ids, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        """Pack each word as the first tokenizer's IDs followed by the bitwise complements of the second's.

        A word's result is empty unless both tokenizers round-trip it.
        """
        strings = words.cast(pa.large_string()).to_pylist()
        is_lossless = True
        id_arrays = []
        word_indices = []
        for tokenizer, vocab_bytes in zip(self._tokenizers, self._spellings):
            ids_per_word = tokenizer.encode(strings)
            ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
            counts = list(map(len, ids_per_word))
            tokens = pa.LargeListArray.from_arrays(
                counts_to_offsets(counts), vocab_bytes.take(ids)
            )
            decoded = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
            is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
            id_arrays.append(~ids if id_arrays else ids)
            word_indices.append(np.repeat(np.arange(len(words)), counts))
        word_indices = np.concatenate(word_indices)
        order = np.argsort(word_indices, kind="stable")
        packed = np.concatenate(id_arrays)[
            order[is_lossless[word_indices[order]]]
        ].tobytes()
        offsets = 4 * counts_to_offsets(
            np.bincount(word_indices, minlength=len(words)) * is_lossless
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def tokenizer_pair(first: bytes, second: bytes) -> TokenizerPair:
    """Return a ``TokenizerPair`` cached per process, so that its word cache is reused across tasks."""
    return TokenizerPair(first, second)
