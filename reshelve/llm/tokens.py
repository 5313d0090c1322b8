"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word per worker."""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from reshelve.llm.arrays import binary_array, binary_buffers
from reshelve.llm.frames import text_udf
from reshelve.llm.texts import Texts, byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Limits for the per-worker token id cache: number of words, and bytes per word.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 40
SLICE_BYTES = 4 << 20
WORDS_PER_CALL = 4096

_LETTER = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_VISIBLE_ASCII = byte_class(bytes(range(0x21, 0x7F)))
# UTF-8 leading bytes that never start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
_VISIBLE_START = byte_class(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class Encoder:
    """A caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries, so texts are split at guaranteed boundaries and only uncached
    words are passed to the tokenizer. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._definition = definition
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _word_edges(self, values: pa.Array, texts: Texts) -> np.ndarray:
        """Mark word boundaries: a space before a word, punctuation after a letter, or a word after a single newline."""
        data = np.frombuffer(texts.raw, np.uint8)
        is_boundary = np.zeros(len(data), bool)
        if self._by_word:
            is_visible = texts.mask(_VISIBLE_START)
            is_boundary[:-1] = (data[:-1] == ord(" ")) & is_visible[1:]
            is_boundary[1:] |= texts.mask(_LETTER)[:-1] & texts.mask(_PUNCTUATION)[1:]
            is_boundary[2:] |= (
                texts.mask(_VISIBLE_ASCII)[:-2]
                & (data[1:-1] == ord("\n"))
                & is_visible[2:]
            )
            for token in (
                token for token in self._added_tokens if token.encode() in texts.raw
            ):
                for row in pc.indices_nonzero(
                    pc.match_substring(values, token)
                ).to_pylist():
                    is_boundary[texts.offsets[row] : texts.offsets[row + 1]] = False
        return is_boundary

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        token_ids = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        if len(self._remembered) + len(cache_misses) > MAX_CACHED_WORDS:
            self._remembered.clear()
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            decoded = [words[index].decode(errors="replace") for index in batch_indices]
            for index, encoding in zip(
                batch_indices,
                self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False),
            ):
                token_ids[index] = np.array(encoding.ids, "<u4").tobytes()
                if len(words[index]) <= MAX_CACHED_WORD_BYTES:
                    self._remembered[words[index]] = token_ids[index]
        return pa.array(token_ids, pa.large_binary())

    def encode(self, values: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text in a binary array, as little-endian uint32 arrays."""
        texts = Texts(values)
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:] - 1
        is_boundary = self._word_edges(values, texts)
        is_boundary[texts.offsets] = is_boundary[ends] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(texts.raw, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids, offsets = binary_buffers(
            self._ids_of(distinct_words).take(words.indices)
        )
        bounds = zip(
            offsets[np.searchsorted(word_offsets, starts)].tolist(),
            offsets[np.searchsorted(word_offsets, ends)].tolist(),
        )
        return [token_ids[start:end].view("<u4") for start, end in bounds]


def token_udf(
    spark: SparkSession,
    transform: Callable[[list[np.ndarray]], pa.Array],
    return_type: str,
    tokenizer_path: str | None,
) -> Column:
    """Return a column that tokenizes each ``text`` and applies ``transform`` to the token ids.

    The tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``, is read on the driver and broadcast. Its
    size is independent of the corpus, and workers cache broadcast values, so the encoder is reused across tasks.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def encode_and_transform(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return transform(broadcast.value["encoder"].encode(texts))

    return text_udf(encode_and_transform, return_type, SLICE_BYTES)
