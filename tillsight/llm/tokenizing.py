"""Tokenize text with a ``tokenizers`` vocabulary file, caching the token ids of each distinct pre-token.

Text is split into pre-tokens before whitespace, and between a letter and sentence punctuation.
Common tokenizers never merge across these boundaries, so pre-tokens can be encoded independently.
"""

import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillsight.llm.words import from_binaries

DEFAULT_VOCABULARY = "word_bpe_49k.json"

TOKEN_ID = np.dtype("<u4")

# These limits cap each worker's pre-token cache at about 120 MB. Cache misses are re-encoded.
_PRE_TOKEN_CACHE_SIZE = 600_000
_MAX_CACHED_LENGTH = 48

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,!?;:#$%&*"
_PLAIN_WORD = re.compile(f" [{_LETTERS}]+")

# Pre-token splitting is disabled unless this text encodes to the same ids with and without it.
_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it?\n\nNew York \t of the\r\nÉté e\u0301 ΟΔΟΣ\u00a0 x_1 = (a + b);\n 你好 "
    f"camelCase {_LETTERS} {''.join(f'a{mark}b{mark}{mark} ' for mark in _PUNCTUATION)}\n"
)

# Bit flags for the byte classes that can start a pre-token, and a lookup table from byte to class.
_SPACE, _MARK = 1, 2
_STARTS = np.zeros(256, np.uint8)
_STARTS[list(string.whitespace.encode())], _STARTS[list(_PUNCTUATION.encode())] = (
    _SPACE,
    _MARK,
)


def _endings() -> np.ndarray:
    """Map a character's last two bytes to a bitmask of the byte classes that start a new pre-token after it."""
    endings = np.zeros((256, 256), np.uint8)
    endings[:, 0x21:] = _SPACE
    endings[:, list(string.ascii_letters.encode())] = _SPACE | _MARK
    for character in map(chr, range(0x80, 0x3001)):
        if character.isspace() or character in _LETTERS:
            endings[*character.encode()[-2:]] = (
                0 if character.isspace() else _SPACE | _MARK
            )
    return endings


class Encoder:
    """Encodes texts without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._endings = _endings()
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }
        self._spelling[ord(" ")] = self._as_model_sees(" a").removesuffix(
            self._spelling[ord("a")]
        )
        self._known: dict[str, bytes] = {}

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(
            f"a {token.content} b{token.content}c " for token in added_tokens
        )
        self._splits = True
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._splits, self._known = False, {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text if given."""
        pre_tokens, text_offsets = self.split(texts)
        ids, offsets = self.encode_pre_tokens(pre_tokens)
        offsets = offsets[text_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return the flattened pre-tokens and per-text offsets."""
        data, offsets = from_binaries(texts, np.uint8)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if self._splits:
            byte_classes = _STARTS.take(data)
            candidates = np.flatnonzero(byte_classes[1:] > 0) + 1
            is_start[
                candidates[
                    self._endings[data[candidates - 2], data[candidates - 1]]
                    & byte_classes[candidates]
                    > 0
                ]
            ] = True
        starts = np.flatnonzero(is_start)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return pre_tokens, np.searchsorted(starts, offsets)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and each pre-token's offset into them."""
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(list(map(self._known.get, distinct)), pa.large_binary())
        cache_misses = distinct[packed.is_null().to_numpy(zero_copy_only=False)]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(
                len(self._known),
                len(self._known) + len(cache_misses) - _PRE_TOKEN_CACHE_SIZE,
            )
        ):
            self._known.popitem()
        packed = pc.replace_with_mask(
            packed,
            packed.is_null(),
            pa.array(map(self._learn, cache_misses), pa.large_binary()),
        )
        ids, offsets = from_binaries(packed.take(dict_encoded.indices), np.uint32)
        return ids.astype(TOKEN_ID, copy=False), offsets

    def _learn(self, pre_token: str) -> bytes:
        # Fast path: plain words only need a per-character mapping, and calling the model directly is 4x as fast.
        if self._splits and _PLAIN_WORD.fullmatch(pre_token):
            ids = [
                token.id
                for token in self._model.tokenize(pre_token.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast(
                [pre_token], add_special_tokens=False
            )[0].ids
        packed = array("I", ids).tobytes()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self._known[pre_token] = packed
        return packed

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )


class SharedTokenizer:
    """Broadcasts a vocabulary file to the executors, so it only needs to exist on the driver.

    The path defaults to ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": vocab_path.read_text(encoding="utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
