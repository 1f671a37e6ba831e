"""Helpers for building small synthetic corpora, and brute-force reference implementations."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm.tokenization import get_tokenizer_path
from tallyhouse.sources.literal import create_dataframe

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key _key _id _copies _score _piece _lane size count digest bucket kept keep_id component "
    "component_id n_shingles score length n_tokens target taken leader vector origin label"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  Words",
    "it's 2024, isn't it?\r\n\r\n  Yes    　x \x1c y \x85 z  ",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|> \n<|endoftext|>",
    "ΟΔΟΣ İstanbul é ́ ﬁ 日本語 \U0001f600\U0001f600 \x00 ½",
    "x" * 3000,
    "long " + " ".join(f"w{i}" for i in range(30_000)),
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]) rows, adding conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_dataframe(spark, padded_rows, "doc_id long, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def generate_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        (edited_words[index],) = generate_words(rng, 1)
    return edited_words


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = reference_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def reference_component_labels(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest index in its connected component, checking all pairs."""
    labels = list(range(n_nodes))
    for i, j in combinations(range(n_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
