"""Count BPE tokens using a heap and a linked list, without producing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.tokenization import ChunkCache, broadcast_tokenizer
from tallyhouse.llm.workers import make_text_udf

_WORD_CACHE_SIZE = 1 << 15
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    documents: DataFrame, tokenizer_file: str, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each full text, without a shuffle.

    ``tokenizer_file`` must be a byte-level BPE tokenizer from the ``tokenizers`` library. Counts
    match the library's when no special tokens are added. An added token in the text counts as one.

    Both counts are 0 for a null or empty text. Each row is counted independently from its text
    alone, so duplicate rows are preserved. Existing columns with either name are overwritten.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    _require_byte_level_bpe(json.loads(definition.value))

    def count(texts: pa.Array) -> np.ndarray:
        return _build_token_counter(definition.value)(texts).sums()

    count_udf = make_text_udf(documents.sparkSession, count, "long")
    text = coalesce(col(text_column).cast("string"), lit(""))
    count_columns = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": count_udf(text),
    }
    return documents.withColumns(count_columns)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    A merge clears its right symbol and leaves stale heap entries, which are skipped when popped.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # One empty sentinel terminates both ends of the linked list, since it is also at index -1.
    symbols = [*symbols, ""]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols) - 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        n_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _TokenCounter:
    """Count a string's tokens, using ``tokenizers`` only to normalize and pre-tokenize it."""

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        merges = config["model"]["merges"]
        pairs = (
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_tokens = lru_cache(_WORD_CACHE_SIZE)(self._merge_word)

    def count(self, text: str) -> int:
        parts = self._added.split(text)
        total = len(parts) - 1
        for part in parts:
            for word, _ in self._find_words(self._normalize(part)):
                total += self._word_tokens(word)
        return total

    def _merge_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        return len(symbols) - count_merges(symbols, self._ranks)


@lru_cache(maxsize=1)
def _build_token_counter(definition: str) -> ChunkCache:
    config = json.loads(definition)
    counter = _TokenCounter(Tokenizer.from_str(definition), config)
    return ChunkCache(
        config, lambda chunk: (counter.count(chunk.decode(errors="replace")),)
    )


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        model.get("type") != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or not all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    ):
        raise ValueError(
            "counting needs a byte-level BPE tokenizer that knows every byte"
        )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        for token in added_tokens
        if token[option]
    ]
    if unsupported:
        raise ValueError(f"cannot count with the tokenizer option {unsupported[0]}")
