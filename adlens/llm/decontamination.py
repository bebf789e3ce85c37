"""Benchmark items that turn up in documents, also when edited.

Items and document windows of their size are compared as sequences of words. Windows reach
over both ends of a document, as it may hold no more than a shortened item. Long items are
looked for by their parts, one of which has no larger share of edits than the whole. A random walk
(the CGK embedding) copies each sequence to a longer one: at every step it writes the
current word, and a random function of step and word says whether to move on. Few edits
between two sequences leave few differing places between their walks. Hashes of a few
sampled places therefore agree for some walk with high probability; where they do, the
edit distance is computed in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from adlens.llm.words import BASE, Words, mixed, pieces, words_of
from adlens.sinks.tables import staged

#: Edits that are allowed, as a share of an item's words.
MOST_EDITS = 0.2
#: Independent walks, and places sampled from each. At the largest number of edits a place agrees
#: in about half of all walks, so one of them agrees in all its places with a probability over 0.95.
#: Over more than ``PART_WORDS`` words walks drift too far apart for that.
WALKS = 24
PLACES = 3
PART_WORDS = 25
FILTER_WORDS = 1 << 16
BLOCK_BYTES = 32 << 20
#: Stands in place of words before and after each text, and equals no word of an item.
FILLER = np.uint64(0xA24BAED4963EE407)


class Items(NamedTuple):
    """Some benchmark items: IDs, word hashes, and for each window size which parts of items have a
    word, as one of 64 bits for each part, the fewest different words of any, and the parts that have
    a given hash of a given walk, as item and first word."""

    ids: list
    words: list[np.ndarray]
    known: dict[int, np.ndarray]
    different: dict[int, int]
    tables: dict[int, dict[int, list[tuple[int, int]]]]


def window_size(words: int) -> int:
    """The size of windows for an item: its number of words, rounded down by a tenth at most."""
    size = 1
    while max(size + 1, size * 11 // 10) <= words:
        size = max(size + 1, size * 11 // 10)
    return size


def part_bounds(words: int) -> list[tuple[int, int]]:
    """Where the parts of an item begin and end: as few as can be, and nearly equal."""
    parts = -(-words // PART_WORDS)
    return [(words * k // parts, words * (k + 1) // parts) for k in range(parts)]


def walk_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each walk and each window of ``size`` words, a hash of the places that are sampled."""
    random = np.random.default_rng(size)
    steps = 2 * size
    sampled = np.zeros((steps, WALKS), bool)
    for walk in range(WALKS):
        sampled[random.choice(steps, min(PLACES, steps), replace=False), walk] = True
    moves = random.integers(0, 1 << 63, (steps, WALKS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    at = np.zeros((WALKS, len(starts)), np.int64)
    keys = np.repeat(np.arange(WALKS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for step in range(int(np.flatnonzero(sampled.any(axis=1))[-1]) + 1):
        word = np.where(at < size, hashes[starts + np.minimum(at, size - 1)], np.uint64(0))
        keys[sampled[step]] = keys[sampled[step]] * BASE + word[sampled[step]]
        at += ((word * moves[step]) >> np.uint64(63)).astype(np.int64)
    return mixed(keys)


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The edit distance from ``item`` to the part of ``text`` that is most like it, and where that ends."""
    ramp = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item):
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (text != word))
        step[0] = k + 1
        row = np.minimum.accumulate(step - ramp) + ramp
    end = int(np.argmin(row))
    return int(row[end]), end


def index_items(ids: list, texts: list[str | None]) -> Items:
    words = words_of(pa.array(texts, pa.string()))
    sets = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
    known: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(FILTER_WORDS + 1, np.uint64))  # the last is for fillers
    different: dict[int, int] = {}
    tables: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    parts = [(k, *cut) for k, own in enumerate(sets) for cut in part_bounds(len(own))]
    for number, (k, first, last) in enumerate(parts):
        own, size = sets[k][first:last], window_size(last - first)
        known[size][own % np.uint64(FILTER_WORDS)] |= np.uint64(1 << number % 64)
        different[size] = min(different.get(size, size), len(np.unique(own[:size])))
        for key in np.unique(walk_hashes(own, np.zeros(1, np.int64), size)).tolist():
            tables[size][key].append((k, first))
    return Items(ids, sets, dict(known), different, {size: dict(t) for size, t in tables.items()})


def _spaced(words: Words, spare: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with ``spare`` fillers before, between and after them, so that windows
    can begin before a text and run past its end. Also which are words, and the text that each
    place belongs to; fillers belong to the text that follows."""
    sizes = np.diff(words.first)
    text_of = np.repeat(np.arange(len(sizes) + 1), np.append(sizes, 0) + spare)
    real = np.zeros(len(text_of), bool)
    real[np.arange(len(words.hashes)) + spare * (np.repeat(np.arange(len(sizes)), sizes) + 1)] = True
    hashes = np.full(len(text_of), FILLER)
    hashes[real] = words.hashes
    return hashes, real, text_of


def _found(words: Words, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """``(text, item, edits, end)`` of each item in each text."""
    spare = int(MOST_EDITS * max(items.tables, default=0) * 1.1)
    hashes, real, text_of = _spaced(words, spare)
    place = np.where(real, hashes % np.uint64(FILTER_WORDS), np.uint64(FILTER_WORDS)).astype(np.int64)
    near = defaultdict(list)
    for size, table in items.tables.items():
        if len(hashes) < size:
            continue
        # A window within the allowed edits shares at least that many words with the item: first
        # all items of this size are looked at together, then each by its bit.
        least, holders = size - int(MOST_EDITS * size * 1.1), items.known[size][place]
        total = np.concatenate([[0], np.cumsum(holders != 0, dtype=np.int32)])
        starts = np.flatnonzero(total[size:] - total[:-size] >= least)
        ends = starts + size - 1
        starts = starts[text_of[starts] == text_of[ends] - ~real[ends]]  # all words are of one text
        for some in np.array_split(starts, len(starts) // 4096 + 1):
            inside = holders[some[:, None] + np.arange(size)]
            shared = np.zeros(len(some), bool)
            for bit in np.flatnonzero(np.bitwise_or.reduce(items.known[size]) >> np.arange(64, dtype=np.uint64) & np.uint64(1)):
                shared |= np.count_nonzero(inside & np.uint64(1 << int(bit)), axis=1) >= least
            # Nor can many different words become one that is said again and again.
            words_in = np.sort(hashes[some[shared][:, None] + np.arange(size)], axis=1)
            different = 1 + np.count_nonzero(np.diff(words_in, axis=1), axis=1)
            some = some[shared][different >= items.different[size] - size + least]
            if not len(some):
                continue
            keys = walk_hashes(hashes, some, size)
            hit = np.isin(keys, np.fromiter(table, np.uint64, len(table)))
            for walk, window in zip(*np.nonzero(hit)):
                text = int(text_of[some[window]])
                for item, before in table[int(keys[walk, window])]:
                    near[text, item].append(int(some[window]) - spare * (text + 1) - before)
    for (text, item), places in near.items():
        own, first, last = items.words[item], int(words.first[text]), int(words.first[text + 1])
        slack, best = int(MOST_EDITS * len(own)), (len(own) + 1, 0)
        runs = np.split(np.unique(places), np.flatnonzero(np.diff(np.unique(places)) > len(own)) + 1)
        for run in runs:
            a, b = max(first, run[0] - 2 * slack), min(last, run[-1] + len(own) + 3 * slack)
            edits, end = fewest_edits(own, words.hashes[a:b])
            best = min(best, (edits, int(a) + end - first))
        if best[0] <= slack:
            yield text, item, *best


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item, edits, item_words, end_word)``: every item that a document holds with at most
    ``MOST_EDITS`` of its words edited, at its best place.

    Words are what white space separates, in lower case. Null and blank documents and items
    are found nowhere. All documents are read once for each block of items of ``BLOCK_BYTES``,
    which is as much as a task holds."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = texts.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        wanted = index_items([r["item"] for r in rows], [r["text"] for r in rows])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch, "text"):
                    found = list(_found(words_of(part.column("text")), wanted))
                    own, item, edits, end = zip(*found) if found else ((), (), (), ())
                    yield pa.RecordBatch.from_arrays([
                        part.column("id").take(pa.array(own, pa.int64())), pa.array([wanted.ids[k] for k in item], item_type),
                        pa.array(edits, pa.int64()), pa.array([len(wanted.words[k]) for k in item], pa.int64()),
                        pa.array(end, pa.int64())], ["id", "item", "edits", "item_words", "end_word"])

        item_type = to_arrow_type(items.schema["item"].dataType)
        return texts.mapInArrow(run, f"id {kinds[0]}, item {kinds[1]}, edits bigint, item_words bigint, end_word bigint")

    # Written block by block, so that the driver never holds the index of more than one.
    return (reduce(DataFrame.unionByName, [staged(search(b), "benchmark-finds") for b in range(blocks)])
            .withColumnsRenamed({"id": id_col, "item": item_col}))
