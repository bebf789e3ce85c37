"""Word and n-gram hashes of whole Arrow batches of texts, worked out with numpy.

Words are what ASCII white space separates, with A-Z in lower case. Only such bytes are
looked at, so UTF-8 needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

PIECE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    """``hashes``, ``starts`` and ``ends`` (byte positions) of all words of some texts; those of
    text ``i`` are at ``first[i]:first[i + 1]``, and its bytes begin at ``offsets[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(32))) * STEP
    h = (h ^ (h >> np.uint64(29))) * STEP
    return h ^ (h >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins. Nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def use_small_batches(spark: SparkSession) -> None:
    """Lets Spark hand rows to Python in batches of about ``PIECE_BYTES``, unless the session has a size of its own.

    A batch otherwise has 10,000 rows, however long, and an executor and its Python workers hold
    each several times over. The setting stays, as results are worked out only when they are read."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(PIECE_BYTES))


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``PIECE_BYTES`` of text each, so that working arrays stay
    small; a longer text comes alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def words_of(texts: pa.Array) -> Words:
    global _powers
    data, offsets = utf8(texts)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first, offsets, data)
    lengths = ends - starts
    if lengths.max() > len(_powers):
        _powers = np.cumprod(np.full(2 * int(lengths.max()), BASE))
    begin = np.cumsum(lengths) - lengths
    place = np.arange(begin[-1] + lengths[-1]) - np.repeat(begin, lengths)
    values = (LOWER[data[inside]].astype(np.uint64) + np.uint64(1)) * _powers[place]
    return Words(mixed(np.add.reduceat(values, begin)), starts, ends, first, offsets, data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words in order; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        total = total * BASE + hashes[k:len(hashes) - n + 1 + k]
    return mixed(total)


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct n-gram hashes in order. Fewer than ``n`` words are one shingle."""
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        yield np.unique(ngrams(words.hashes[a:b], min(n, max(b - a, 1))) + np.uint64(min(n, b - a)))
