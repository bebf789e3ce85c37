"""Alignment of the tokens that two tokenizers cut the same texts into.

The ends of both token rows are merged by their byte positions. Binary searches along the
diagonals of that merge cut it into pieces of equal work that don't depend on each other.
Each piece emits the ends that both rows share; groups that cross a cut are stitched from
the shared ends on both sides of it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from adlens.llm.words import pieces

#: The runs of characters that byte-level vocabularies merge by themselves.
WORD = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs of white space before a word that are too long for the pattern above.
LONG_SPACE = re.compile("(?<![{0}])[{0}]{{100000,}}+(?!\\Z)".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
#: Steps of the merge in one piece.
PIECE_STEPS = 1 << 16
#: Links that a task rates at a time; a row with more is rated alone.
RATED_LINKS = 1 << 18


class Encoder(NamedTuple):
    """A tokenizer file by its content, so that executors need not see the file."""

    content: bytes
    sentencepiece: bool


def load_encoder(name: str, folder: str | None = None) -> Encoder:
    """The tokenizer in the file ``name``: a SentencePiece ``.model``, or the ``.json`` of a byte-level BPE.

    ``folder`` defaults to the one that TOKENIZER_DIR names; ``name`` may be a whole path."""
    path = os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    with open(path, "rb") as file:
        return Encoder(file.read(), path.endswith(".model"))


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def _opened(encoder: Encoder):
    """A function from texts to lists of IDs, and the bytes of each ID. Both see a space before each text."""
    if encoder.sentencepiece:
        model = SentencePieceProcessor(model_proto=encoder.content)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        own = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        return lambda texts: model.encode(texts, num_threads=1), pa.array(own, pa.binary())
    model, signs = json.loads(encoder.content)["model"], _byte_of_sign()
    ranks = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items()}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the IDs of a byte-level vocabulary must follow the order of its merges")
    own = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        own[i] = token
    coding = Encoding("byte-level", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        # The last sign of a run goes with the next word. Cut off before it, a run of any length matches without steps back.
        cuts = [m.end() - 1 for m in LONG_SPACE.finditer(text)] if len(text) > 100_000 else []
        return [i for a, b in zip([0, *cuts], [*cuts, len(text)]) for i in coding.encode_ordinary(text[a:b])] if cuts else coding.encode_ordinary(text)

    return lambda texts: [encode(" " + t) for t in texts], pa.array(own, pa.binary())


def cut_merge(left: np.ndarray, right: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """How much of two sorted rows without repeats lies before each cut, with ``steps`` values between cuts.

    Equal values are never parted, so a piece may hold one value more or less."""
    at = np.append(np.arange(0, len(left) + len(right), steps), len(left) + len(right))
    low, high = np.maximum(at - len(right), 0), np.minimum(at, len(left))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = left[middle] <= right[at[open_] - middle - 1]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    other = at - low
    parted = np.flatnonzero((low > 0) & (other < len(right)))
    other[parted] += left[low[parted] - 1] == right[other[parted]]
    return low, other


def shared_ends(left: np.ndarray, right: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The places in both sorted rows of the values that they share."""
    cuts_l, cuts_r = cut_merge(left, right, steps)
    found = []
    for a, b, c, d in zip(cuts_l, cuts_l[1:], cuts_r, cuts_r[1:]):
        if a < b and c < d:
            place = np.minimum(np.searchsorted(right[c:d], left[a:b]), d - c - 1)
            same = np.flatnonzero(right[c:d][place] == left[a:b])
            found.append((a + same, c + place[same]))
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in (zip(*found) if found else ((), ())))


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All IDs in a row, and where those of each text begin."""
    first = np.cumsum([0, *map(len, rows)])
    return np.fromiter(chain.from_iterable(rows), np.int32, first[-1]), first


def _ends(ids: np.ndarray, table: pa.Array) -> tuple[np.ndarray, memoryview]:
    taken = table.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    return np.frombuffer(offsets, np.int32)[:len(ids) + 1], memoryview(data or b"").cast("B")


@lru_cache(maxsize=2)
def _written(ids: int) -> pa.Array:
    """Every ID in decimals, with each sign that may follow it."""
    return pa.array([f"{i}{sign}" for sign in ",|;" for i in range(ids)], pa.binary())


def _aligned(texts: list[str | None], left: Encoder, right: Encoder) -> list[pa.Array]:
    """For each text the number of its left and right tokens, its groups and its links."""
    sides = []
    for encode, table in (_opened(left), _opened(right)):
        ids, first = _flat(encode([t or "" for t in texts]))
        sides.append((ids, first, table, *_ends(ids, table)))
    kept = []
    for k, text in enumerate(texts):
        whole = b" " + text.encode() if text else b""
        kept.append(bool(whole) and all(data[ends[first[k]]:ends[first[k + 1]]] == whole for _, first, _, ends, data in sides))
    parts = []
    for ids, first, table, _, _ in sides:
        counts = np.diff(first) * kept
        ids = ids[np.repeat(kept, np.diff(first))]
        parts.append((ids, counts, _ends(ids, table)[0]))
    (ids_l, count_l, ends_l), (ids_r, count_r, ends_r) = parts
    last_l, last_r = shared_ends(ends_l[1:], ends_r[1:])

    # In the written groups, a token stands behind those of its own row and of the other row's groups before it.
    size = max(len(table) for _, _, table, _, _ in sides)
    sizes_l, sizes_r = np.diff(last_l, prepend=-1), np.diff(last_r, prepend=-1)
    signs = np.empty(len(ids_l) + len(ids_r), np.int32)
    place_l = np.arange(len(ids_l)) + np.repeat(last_r + 1 - sizes_r, sizes_l)
    place_r = np.arange(len(ids_r)) + np.repeat(last_l + 1, sizes_r)
    signs[place_l], signs[place_r] = ids_l, ids_r
    signs[place_l[last_l]] += size
    signs[place_r[last_r]] += 2 * size
    ends, data = _ends(signs, _written(size))
    cuts = ends[np.append(0, np.cumsum(count_l + count_r))].tolist()
    groups = pa.array([bytes(data[a:max(a, b - 1)]) for a, b in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string())
    links = ids_l[last_l].astype(np.int64) << 32 | ids_r[last_r]
    first = np.searchsorted(last_l, np.append(0, np.cumsum(count_l)))
    return [pa.array(count_l), pa.array(count_r), groups, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(links))]


def align_tokens(docs: DataFrame, left: Encoder, right: Encoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_left, n_right, groups, links)`` for every row of ``docs``.

    ``groups`` are the smallest runs of tokens that cover the same bytes, written as ``1,2|7;3|8,9``: left
    IDs before the bar, right ones behind it. ``links`` holds the last left and right ID of each group,
    which end together, as ``left << 32 | right``.

    Texts are read with one space before them. Null and empty texts have no tokens, and neither have
    those that one of the tokenizers does not give back byte by byte. Rows with equal or no IDs each
    stay."""
    names = ["n_left", "n_right", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), *_aligned(part.column("text").to_pylist(), left, right)], ["id", *names])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_left bigint, n_right bigint, groups string, links array<bigint>"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def rate_links(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` in place of ``links``.

    The count of a link is how often it occurs in all rows. ``count_sum`` adds up the counts of a
    row's links; ``n_best`` is how many of them have the highest count of their right ID.

    Of two tokens that end together, one ends with the bytes of the other. So two vocabularies have
    at most as many different links as their tokens have bytes. That is what each task gets to hold."""
    table = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count")).toArrow().sort_by("link")
    link, count = table["link"].to_numpy(), table["count"].to_numpy()
    right = link & 0xFFFFFFFF
    highest = np.zeros(int(right.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, right, count)
    values = np.stack([count == highest[right], count]).astype(np.int64)
    rest = [c for c in rows.columns if c != "links"]

    def rated(links: pa.ListArray) -> np.ndarray:
        ends = np.append(0, np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        place = np.searchsorted(link, links.flatten().to_numpy(zero_copy_only=False))
        return np.stack([np.diff(np.append(0, np.cumsum(v[place]))[ends]) for v in values])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            part = np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // RATED_LINKS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(links)]
            sums = np.concatenate([rated(links.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])], axis=1)
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), *map(pa.array, sums)], [*rest, "n_best", "count_sum"])

    kinds = T.StructType([rows.schema[c] for c in rest]).add("n_best", T.LongType()).add("count_sum", T.LongType())
    return rows.mapInArrow(run, kinds)
