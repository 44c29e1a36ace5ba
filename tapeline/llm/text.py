"""Helpers the text operators share: reading the documents table and cutting
texts into hashed words with array arithmetic inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that one step of array work takes; a longer text is a step of its own.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes between words: white space alone, or with all other ASCII characters that are no letter or digit.
SPACE, PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def encoded(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; null counts as empty."""
    return [b"" if x is None else x for x in column.cast("binary").to_pylist()]


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs ``[start, end)`` of about ``size`` bytes, so that the
    arrays made from them stay small however large the batch is."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(n, _BASE))
        down = np.cumprod(np.full(n, inverse))
    return up, down


def hashed_words(texts: list[bytes], between: np.ndarray = SPACE, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, with ``lower`` ASCII letters in lower case; ``between`` marks the bytes between words.

    Returns the 64-bit hashes of all words in order, and for each text the
    index of its first word (one more entry closes the last text). A word's
    hash is a polynomial in its bytes, taken from running sums over the chunk.
    """
    joined = b"\n".join([*texts, b""])
    joined = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    at = np.concatenate([[0], np.cumsum(sizes)])
    if not len(joined):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    edge = np.diff(between[joined].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = _powers(1 << int(len(joined)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[: len(joined)])])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    return words, np.searchsorted(starts, at)
