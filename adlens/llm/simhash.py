"""Groups of documents whose SimHash fingerprints differ in a few bits.

Fingerprints are the leaves of a binary trie that is joined with itself: pairs of nodes go down
together, the bits in which they differ add up, and a pair ends once they exceed the budget.

To spread that over many tasks, the bits are cut into more blocks than may differ. Two close
fingerprints agree on some of the blocks wholly, so there is a trie for each choice of such
blocks, with their bits on top, and only nodes that agree on these are paired. A trie is stored
as a sorted row of leaves in parts of bounded size. Leaves below one node that fill several
parts are joined part by part, unless the bits that all leaves of a part share rule it out.
Every step emits at most one link for each leaf, which keeps together what the join connects.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adlens.llm.words import pieces
from adlens.operators.graph import connected_components
from adlens.operators.lookup import spread_join
from adlens.sinks.tables import staged

SEED = 42
BITS = 64
#: Bytes of text that are split into words at a time.
BLOCK_BYTES = 1 << 20
#: Leaves in one part of a trie, leaves that an average node on which blocks agree may have, and
#: pairs of leaves that are compared at once rather than by going down further.
PART_LEAVES = 1 << 10
NODE_LEAVES = 1 << 8
LEAF_PAIRS = 1 << 8
TOP = np.uint64(1 << 63)
_space = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``words`` words, A-Z in lower case and one space between; of all words if there are fewer."""
    at, kept, short = 0, [], True
    while at < len(text):
        edge = _space.search(text, at + BLOCK_BYTES)
        end = edge.start() if edge else len(text)
        kept += text[at:end].lower().split()
        at = end
        if len(kept) >= words:
            joined, sizes = b" ".join(kept), np.fromiter(map(len, kept), np.int64, len(kept))
            ends = np.cumsum(sizes + 1) - 1
            spans = zip((ends - sizes).tolist(), ends[words - 1:].tolist())
            yield np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(kept) - words + 1)
            kept, short = kept[len(kept) - words + 1:], False
    if short and kept:
        yield np.array([xxh64_intdigest(b" ".join(kept), SEED)], np.uint64)


def fingerprint(text: bytes, words: int = 4) -> int:
    """The bits that more than half of the shingle hashes have set; 0 without words."""
    counts, n = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, words):
        counts += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [fingerprint(t or b"", words) for t in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "mark"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, mark bigint")


def tries(leaves: int, budget: int) -> list[list[tuple[int, int]]]:
    """The blocks of each trie as ``(lowest bit, width)``, topmost first.

    With more fingerprints, more blocks must agree, so that the nodes that they lead to stay small."""
    agree = next(k for k in range(1, BITS) if leaves >> (BITS * k // (budget + k)) <= NODE_LEAVES or budget + k == BITS)
    cuts = [BITS * k // (budget + agree) for k in range(budget + agree + 1)]
    blocks = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
    return [[*chosen, *(b for b in blocks if b not in chosen)] for chosen in combinations(blocks, agree)]


def to_path(marks: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """Fingerprints with their bits in the order of ``blocks``."""
    path = np.zeros(len(marks), np.uint64)
    for low, width in blocks:
        path = path << np.uint64(width) | marks >> np.uint64(low) & np.uint64((1 << width) - 1)
    return path


def from_path(path: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    marks = np.zeros(len(path), np.uint64)
    for low, width in reversed(blocks):
        marks |= (path & np.uint64((1 << width) - 1)) << np.uint64(low)
        path = path >> np.uint64(width)
    return marks


def close_leaves(left: np.ndarray, right: np.ndarray, agree: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the leaves of two sorted rows that differ in up to ``budget`` bits, none of them among
    the ``agree`` topmost. If both are the same row, each pair comes once."""
    same, top = left is right, np.uint64(BITS - agree)
    keys = np.intersect1d(left >> top, right >> top)
    nodes = np.stack([np.searchsorted(row >> top, keys, side) for row in (left, right) for side in ("left", "right")] + [np.zeros(len(keys), int)])
    found = []
    for depth in range(agree, BITS + 1):
        a, a_end, b, b_end, _ = nodes
        few = (a_end - a) * (b_end - b) <= LEAF_PAIRS
        a, a_end, b, b_end, _ = nodes[:, few]
        count = (a_end - a) * (b_end - b)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        wide = np.repeat(b_end - b, count)
        i, j = np.repeat(a, count) + place // wide, np.repeat(b, count) + place % wide
        near = (np.bitwise_count(left[i] ^ right[j]) <= budget) & (~np.bool_(same) | (i < j))
        found.append((i[near], j[near]))
        nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            break
        a, a_end, b, b_end, spent = nodes
        bit = np.uint64(BITS - 1 - depth)
        ones = [np.append(0, np.cumsum(row >> bit & np.uint64(1))).astype(int) for row in (left, right)]
        a_mid, b_mid = a_end - ones[0][a_end] + ones[0][a], b_end - ones[1][b_end] + ones[1][b]
        nodes = np.concatenate([np.stack(n) for n in (
            (a, a_mid, b, b_mid, spent), (a_mid, a_end, b_mid, b_end, spent),
            (a, a_mid, b_mid, b_end, spent + 1), (a_mid, a_end, b, b_mid, spent + 1))], axis=1)
        a, a_end, b, b_end, spent = nodes
        nodes = nodes[:, (a < a_end) & (b < b_end) & (spent <= budget) & (~np.bool_(same) | (a <= b))]
    return tuple(np.concatenate(side) for side in zip(*found))


def spanning(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links to the first of each group that the pairs ``(i, j)`` of ``n`` things connect."""
    root = np.arange(n)
    while True:
        before, low = root.copy(), np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            linked = np.flatnonzero(root != np.arange(n))
            return linked, root[linked]


def _parts(marks: DataFrame, shapes: list, agree: list[int]) -> DataFrame:
    """Sorted rows of leaves: ``(trie, first, keys, ones, zeros, leaves)``.

    ``keys`` are the top nodes of the first and the last leaf; ``ones`` and ``zeros`` have the bits that
    are set, or not set, in all leaves. A part ends where a node does, if it can."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column("mark").to_numpy().view(np.uint64)
            for k, blocks in enumerate(shapes):  # with the topmost bit turned, signed numbers sort like a trie
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(mark), k, np.int32)), pa.array((to_path(mark, blocks) ^ TOP).view(np.int64))], ["trie", "path"])

    def part(trie: int, leaves: np.ndarray) -> dict:
        signed = lambda x: int(np.uint64(x).astype(np.int64))
        keys = sorted({signed(leaves[k] >> np.uint64(BITS - agree[trie])) for k in (0, -1)})
        return {"trie": trie, "first": signed(leaves[0]), "keys": keys, "ones": signed(np.bitwise_and.reduce(leaves)),
                "zeros": signed(np.bitwise_and.reduce(~leaves)), "leaves": leaves.tobytes()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = np.zeros(0, np.uint64), 0
        for batch in [*batches, None]:
            found = []
            tries_here = batch.column("trie").to_numpy() if batch else np.array([-1])
            path = batch.column("path").to_numpy().view(np.uint64) ^ TOP if batch else np.zeros(1, np.uint64)
            for trie in np.unique(tries_here):
                if trie != own:
                    found += [part(own, held)] if len(held) else []
                    held, own = np.zeros(0, np.uint64), int(trie)
                if trie < 0:
                    break
                held = np.concatenate([held, path[tries_here == trie]])
                key = held >> np.uint64(BITS - agree[own])
                begins, start = np.flatnonzero(np.append(True, key[1:] != key[:-1])), 0
                while len(held) - start > PART_LEAVES:
                    end = int(begins[np.searchsorted(begins, start + PART_LEAVES, "right") - 1])
                    end = end if end > start else start + PART_LEAVES
                    found.append(part(own, held[start:end]))
                    start = end
                held = held[start:]
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema(fields))

    fields = [("trie", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(pa.int64())), ("ones", pa.int64()), ("zeros", pa.int64()), ("leaves", pa.binary())]
    return (marks.mapInArrow(rows, "trie int, path bigint").repartitionByRange("trie", "path").sortWithinPartitions("trie", "path")
            .mapInArrow(cut, "trie int, first bigint, keys array<bigint>, ones bigint, zeros bigint, leaves binary"))


def _links(parts: DataFrame, shapes: list, agree: list[int], budget: int) -> DataFrame:
    """``(src, dst)`` that connect close fingerprints within ``leaves``, or between them and ``others``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                blocks, left = shapes[row["trie"]], np.frombuffer(row["leaves"], np.uint64)
                right = np.frombuffer(row["others"], np.uint64) if "others" in row else left
                i, j = close_leaves(left, right, agree[row["trie"]], budget)
                both = left if right is left else np.concatenate([left, right])
                marks = from_path(both, blocks).view(np.int64)
                i, j = spanning(i, j + (len(both) - len(right)), len(both))
                yield pa.RecordBatch.from_arrays([pa.array(marks[i]), pa.array(marks[j])], ["src", "dst"])

    return parts.mapInArrow(run, "src bigint, dst bigint")


def close_marks(marks: DataFrame, leaves: int, budget: int) -> DataFrame:
    """``(src, dst)`` among distinct fingerprints ``(mark)``, ``leaves`` in number: following them leads from
    each to all that chains of steps of up to ``budget`` bits reach."""
    shapes = tries(leaves, budget)
    agree = [sum(width for _, width in blocks[:len(blocks) - budget]) for blocks in shapes]
    parts = staged(_parts(marks, shapes, agree), "trie-parts")
    ends = parts.select("trie", "first", "ones", "zeros", F.explode("keys").alias("key"))
    a, b = ends.alias("a"), ends.alias("b")
    apart = F.bit_count(F.expr("(a.ones & b.zeros) | (a.zeros & b.ones)"))
    pairs = (a.join(b, (F.col("a.trie") == F.col("b.trie")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.first") < F.col("b.first")) & (apart <= budget))
             .select("a.trie", F.col("a.first").alias("first"), F.col("b.first").alias("other")))
    leaves_of = parts.select("trie", "first", "leaves")
    across = (pairs.join(leaves_of, ["trie", "first"])
              .join(leaves_of.withColumnsRenamed({"first": "other", "leaves": "others"}), ["trie", "other"]).select("trie", "leaves", "others"))
    within = _links(parts.select("trie", "leaves"), shapes, agree, budget)
    return within.unionByName(_links(across, shapes, agree, budget))


def group_by_simhash(docs: DataFrame, words: int = 5, budget: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in up to ``budget`` bits. ``component_id`` is the smallest
    ID that links lead to, itself included. Texts without words, and null ones, have the fingerprint
    zero and link like any other. A row without an ID takes the ID of its group, if any has one. Rows
    with equal IDs each stay."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = staged(_fingerprints(texts, words), "fingerprints")
    marks = staged(rows.groupBy("mark").agg(F.min("id").alias("id")), "distinct-fingerprints")
    links = staged(close_marks(marks.select("mark"), marks.count(), budget), "fingerprint-links")
    named = marks.join(connected_components(links).withColumnRenamed("id", "mark"), "mark", "left").select("mark", "id", F.coalesce("component", "mark").alias("group"))
    smallest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    found = spread_join(rows, spread_join(named.select("mark", "group"), smallest, "group").select("mark", "component_id"), "mark")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
