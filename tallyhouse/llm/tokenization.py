"""Tokenizer loading and cached tokenization that encodes each distinct word once per worker.

The supported tokenizers never let a token span the start of a word. Texts are therefore split into
*chunks*, roughly words, and only chunks missing from the worker's cache are tokenized.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import RaggedArray, hash_spans

_CACHE_MAX_BYTES = 32 << 20
_CACHE_SLOTS = 1 << 22
# ASCII whitespace and separators, plus the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# ASCII punctuation, excluding the apostrophe (contractions) and special-token delimiters.
_BOUNDARY_PUNCTUATION = sorted(set(string.punctuation.encode()) - set(b"'<|>"))
# UTF-8 Latin or Cyrillic letters and an optional leading space: one word to a byte-level tokenizer.
_PLAIN_WORD = re.compile(
    rb" ?(?:[A-Za-z]++|(?!\xc3[\x97\xb7])[\xc3-\xc8\xd0\xd1][\x80-\xbf])++"
)
# Tokenizer pipeline steps that are known to process each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition, whose size is bounded by its vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class ChunkCache:
    """Maps texts to integers chunk by chunk, memoizing the results in a size-bounded cache.

    A hash table gives one candidate entry per chunk, and a byte comparison confirms the hit.
    """

    def __init__(
        self,
        config: dict,
        compute_fn: Callable[[bytes], Sequence[int]],
        max_bytes: int = _CACHE_MAX_BYTES,
    ) -> None:
        self._cutter = _TextSplitter(config)
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._chunks = _RowBuffer(np.uint8)
        self._results = _RowBuffer(np.int32)
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated chunk results for each text."""
        chunks, text_offsets = self._cutter.cut(RaggedArray.of_texts(texts))
        dict_encoded = chunks.to_binary().dictionary_encode()
        entry_ids = self._remember(RaggedArray.of_texts(dict_encoded.dictionary))
        results = self._results.rows.take(entry_ids).take(
            dict_encoded.indices.to_numpy()
        )
        self._trim()
        return RaggedArray(results.values, results.offsets[text_offsets])

    def _remember(self, distinct_chunks: RaggedArray) -> np.ndarray:
        """Return each chunk's cache entry ID, computing and storing results for cache misses."""
        slots = (
            hash_spans(
                distinct_chunks.values, distinct_chunks.starts, distinct_chunks.lengths
            )
            % _CACHE_SLOTS
        )
        entry_ids = self._slots[slots]
        cached_chunks = self._chunks.rows.to_binary().take(entry_ids)
        is_miss = np.asarray(pc.not_equal(cached_chunks, distinct_chunks.to_binary()))
        misses = distinct_chunks.take(is_miss)

        data = misses.values.tobytes()
        values = array("i")
        lengths = []
        for start, stop in pairwise(misses.offsets.tolist()):
            result = self._compute(data[start:stop])
            values.extend(result)
            lengths.append(len(result))
        entry_ids[is_miss] = self._slots[slots[is_miss]] = (
            self._chunks.count + np.arange(len(misses))
        )
        self._chunks.extend(misses)
        self._results.extend(RaggedArray.of_lengths(np.asarray(values), lengths))
        return entry_ids

    def _trim(self) -> None:
        """Evict the newest entries until the cache fits, since frequent chunks appear early."""
        while self._chunks.nbytes + self._results.nbytes > self._max_bytes:
            self._chunks.count = self._results.count = max(
                self._chunks.count * 7 // 8, 1
            )
            self._slots[self._slots >= self._chunks.count] = 0


class _RowBuffer:
    """Growable row storage that over-allocates so most appends do not copy existing rows.

    Row 0 is an empty sentinel that never matches a chunk.
    """

    def __init__(self, dtype: type) -> None:
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(2, np.int64)
        self.count = 1

    @property
    def rows(self) -> RaggedArray:
        return RaggedArray(
            self._values[: self._offsets[self.count]], self._offsets[: self.count + 1]
        )

    @property
    def nbytes(self) -> int:
        return self.rows.values.nbytes + self.rows.offsets[2:].nbytes

    def extend(self, rows: RaggedArray) -> None:
        end = self._offsets[self.count]
        self._values = self._put(self._values, end, rows.values)
        self._offsets = self._put(self._offsets, self.count, end + rows.offsets)
        self.count += len(rows)

    @staticmethod
    def _put(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
        stop = start + len(values)
        if stop > len(buffer):
            existing = buffer[:start]
            buffer = np.empty(4 * stop, buffer.dtype)
            buffer[:start] = existing
        buffer[start:stop] = values
        return buffer


class _TextSplitter:
    """Splits texts at boundaries no token can span. Unrecognized tokenizers get unsplit texts."""

    def __init__(self, config: dict) -> None:
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._is_safe = _tokenizes_words_independently(config)
        ambiguous_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(content.encode()[0] for content in added_tokens),
        ]
        self._starts_word = ~np.isin(np.arange(256), ambiguous_bytes)
        self._is_mark = np.isin(np.arange(256), _BOUNDARY_PUNCTUATION)

    def cut(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return all chunks, and offsets giving each text's first chunk followed by the total."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._is_safe:
            current_bytes, next_bytes = data[:-1], data[1:]
            precedes_word = self._starts_word.take(next_bytes) & ~is_boundary[1:-1]
            is_newline = current_bytes == ord("\n")
            is_boundary[:-2] |= precedes_word & (
                is_newline | (current_bytes == ord(" "))
            )
            is_boundary[1:-1] |= precedes_word & is_newline
            is_boundary[1:-1] |= _is_letter_end(current_bytes) & self._is_mark.take(
                next_bytes
            )
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(data, boundaries), np.searchsorted(boundaries, texts.offsets)


def encode_documents(definition: str, texts: pa.Array, end_id: int) -> RaggedArray:
    """Encode each text as ``tokenizers`` would without special tokens, and append ``end_id``."""
    ids = _build_encoder(definition)(texts)
    return RaggedArray.of_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> ChunkCache:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task has one core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)

    def encode(chunk: bytes) -> list[int]:
        return tokenizer.encode(
            chunk.decode(errors="replace"), add_special_tokens=False
        ).ids

    if not _is_plain_word_byte_level(config):
        return ChunkCache(config, encode)

    # Fast path: plain words can go directly to the tokenizer's model, which is three times as fast.
    tokenize = tokenizer.model.tokenize
    alphabet = _byte_level_alphabet()

    def encode_word(chunk: bytes) -> list[int]:
        if _PLAIN_WORD.fullmatch(chunk):
            return [
                token.id
                for token in tokenize(codecs.charmap_decode(chunk, None, alphabet)[0])
            ]
        return encode(chunk)

    return ChunkCache(config, encode_word)


def _is_letter_end(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the last byte of each ASCII or Latin-1 letter."""
    mask = (data | 0x20) - np.uint8(ord("a")) < 26
    mask[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    return mask


def _byte_level_alphabet() -> str:
    """Return the byte-to-character table. Non-printable bytes map to code points above U+00FF."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        char if char in alphabet else next(substitutes) for char in map(chr, range(256))
    )


def _is_plain_word_byte_level(config: dict) -> bool:
    return (
        _tokenizes_words_independently(config)
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )


def _tokenizes_words_independently(config: dict) -> bool:
    for token in config["added_tokens"]:
        may_span_boundary = set(token["content"].encode()) & {
            *b" \n",
            *_BOUNDARY_PUNCTUATION,
        }
        if may_span_boundary or token["lstrip"] or token["rstrip"]:
            return False
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    drops_whitespace = pre_tokenizers[:1] == [_WORD_PRE_TOKENIZER]
    other_steps = pre_tokenizers[1:] if drops_whitespace else pre_tokenizers
    if any(
        step["type"] != "ByteLevel" or step["add_prefix_space"] for step in other_steps
    ):
        return False
    if drops_whitespace:
        return all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
    return (
        not normalizers
        and len(other_steps) == 1
        and other_steps[0].get("use_regex", True)
    )


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []
