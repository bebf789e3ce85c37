"""Phrases of words that occur together more often than apart.

Runs of two and three words are counted in quotient filters. The IDs of a run's words are packed
into one number, which an invertible permutation spreads evenly. Its topmost bits, the quotient,
say where the run is kept; the rest, the remainder, is kept in full. So nothing is lost: the IDs
come back from both. Remainders seen once need no counter. Filters are sorted, and those of all
parts of the corpus are merged quotient by quotient.

Word IDs have to be the same everywhere, but the words of a large corpus are too many for each task
to hold. Texts are first written in blocks with word numbers of their own, and each block is then
sent the IDs of its words alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.words import pieces
from adlens.operators.lookup import small_side
from adlens.sinks.tables import staged

#: Words in a block, runs that a task sorts at a time, and runs that one quotient should get.
BLOCK_WORDS = 1 << 20
SORTED_RUNS = 1 << 21
QUOTIENT_RUNS = 1 << 19
LEAST_QUOTIENT_BITS = 8
#: Bytes of text and words of a block that are worked on at a time.
SLICE_BYTES = 1 << 21
SLICE_WORDS = 1 << 17
#: Signs that end a piece become commas, a tab becomes a blank, and A-Z lower case.
BREAK = b","
_signs = bytes.maketrans(b".;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b",,,,,,,,, abcdefghijklmnopqrstuvwxyz")


def _words(texts: list[bytes]) -> Iterator[pa.Array]:
    """The words of some texts, with ``BREAK`` between pieces and texts."""
    data = BREAK.join([*texts, b""]).translate(_signs).replace(BREAK, b" , ")
    at = 0
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield pa.array(data[at:end].split(), pa.binary())
        at = end


def _blocks(texts: DataFrame) -> DataFrame:
    """``(lang, block, size, words, counts, codes)``: texts as places in a list of their own words."""
    fields = [("lang", pa.string()), ("block", pa.string()), ("size", pa.int64()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("codes", pa.binary())]

    def block(lang: str, held: list[pa.Array]) -> pa.RecordBatch:
        coded = pa.chunked_array(held).dictionary_encode().unify_dictionaries().combine_chunks()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int32)
        counts = np.bincount(codes, minlength=len(words))
        size = len(codes) - sum(counts[k] for k, w in enumerate(words) if w == BREAK)
        row = {"lang": lang, "block": uuid.uuid4().hex, "size": int(size), "words": [w.decode() for w in words], "counts": counts.tolist(), "codes": codes.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        for batch in batches:
            for part in pieces(batch, "text"):
                by_lang: dict[str, list[bytes]] = {}
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                    by_lang.setdefault(lang, []).append(text or b"")
                for lang, found in by_lang.items():
                    held.setdefault(lang, []).extend(_words(found))
                    if sum(map(len, held[lang])) >= BLOCK_WORDS:
                        yield block(lang, held.pop(lang))
        for lang, found in held.items():
            yield block(lang, found)

    return texts.mapInArrow(run, "lang string, block string, size bigint, words array<string>, counts array<bigint>, codes binary")


class Filters:
    """How runs of up to three word IDs of ``id_bits`` bits are packed, permuted and cut in two."""

    def __init__(self, id_bits: int, runs: int):
        if id_bits > 32:
            raise ValueError("more than 2**32 frequent words")
        self.id_bits, self.half = id_bits, (3 * id_bits + 1) // 2
        wanted = max(LEAST_QUOTIENT_BITS, (runs // QUOTIENT_RUNS).bit_length(), 2 * self.half - 64)
        self.quotient_bits = min(wanted, self.half)
        self.width = max(1, (2 * self.half - self.quotient_bits + 7) // 8)

    def _round(self, half: np.ndarray, k: int) -> np.ndarray:
        mixed = (half + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - self.half)

    def cut(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The quotient and the remainder of each run."""
        b, h, q = self.id_bits, self.half, self.quotient_bits
        low = np.uint64(2 * b - h)
        left = first << np.uint64(h - b) | second >> low
        right = (second & (np.uint64(1) << low) - np.uint64(1)) << np.uint64(b) | third
        for k in range(4):
            left, right = right, left ^ self._round(right, k)
        rest = np.uint64(h - q)
        return (left >> rest).astype(np.uint32), (left & (np.uint64(1) << rest) - np.uint64(1)) << np.uint64(h) | right

    def join(self, quotient: int, remainder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word IDs of each run."""
        b, h, q = self.id_bits, self.half, self.quotient_bits
        mask = lambda bits: np.uint64((1 << bits) - 1)
        left, right = np.uint64(quotient << (h - q)) | remainder >> np.uint64(h), remainder & mask(h)
        for k in reversed(range(4)):
            left, right = right ^ self._round(left, k), left
        low = np.uint64(2 * b - h)
        return left >> np.uint64(h - b), (left & mask(h - b)) << low | right >> np.uint64(b), right & mask(b)

    def pack(self, remainders: np.ndarray) -> bytes:
        return remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.width].tobytes()

    def unpack(self, data: bytes) -> np.ndarray:
        whole = np.zeros((len(data) // self.width, 8), np.uint8)
        whole[:, :self.width] = np.frombuffer(data, np.uint8).reshape(-1, self.width)
        return whole.view("<u8").ravel()


def _runs(blocks: DataFrame, filters: Filters) -> DataFrame:
    """Sorted filters of parts of the corpus: ``(quotient, once, often, counts)``."""
    def sorted_filter(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        quotient, remainder = (np.concatenate(side) for side in zip(*held))
        order = np.argsort(quotient, kind="stable")
        quotient, remainder = quotient[order], remainder[order]
        cuts = np.append(np.flatnonzero(np.append(True, quotient[1:] != quotient[:-1])), len(quotient)) if len(quotient) else [0]
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, n = np.unique(remainder[a:b], return_counts=True)
            rows.append((int(quotient[a]), filters.pack(own[n == 1]), filters.pack(own[n > 1]), n[n > 1].astype(np.int32).tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["quotient", "once", "often", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for codes, known in zip(batch.column("codes"), batch.column("known")):
                codes = np.frombuffer(codes.as_buffer(), np.int32)
                ids = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
                ids[known.values.field("code").to_numpy()] = known.values.field("id").to_numpy()
                for start in range(0, len(codes), SLICE_WORDS):
                    own = np.append(ids[codes[start:start + SLICE_WORDS + 2]], np.zeros(2, np.uint64))[:SLICE_WORDS + 2]
                    pair = np.flatnonzero((own[:-2] > 0) & (own[1:-1] > 0))
                    triple = pair[own[pair + 2] > 0]
                    at = np.concatenate([pair, triple])
                    third = np.concatenate([np.zeros(len(pair), np.uint64), own[triple + 2]])
                    held.append(filters.cut(own[at], own[at + 1], third))
                    size += len(at)
                    if size >= SORTED_RUNS:
                        yield sorted_filter(held)
                        held, size = [], 0
        if held:
            yield sorted_filter(held)

    return blocks.mapInArrow(run, "quotient bigint, once binary, often binary, counts binary")


def _merged(runs: DataFrame, filters: Filters, least: int) -> DataFrame:
    """``(first, second, third, a)`` of all runs that occur ``least`` times; ``third`` is 0 for two words."""
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        once, often = (filters.unpack(b"".join(table.column(c).to_pylist())) for c in ("once", "often"))
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)
        own, place = np.unique(np.concatenate([once, often]), return_inverse=True)
        total = np.bincount(place[:len(once)], minlength=len(own))
        np.add.at(total, place[len(once):], counts)
        kept = total >= least
        ids = filters.join(key[0].as_py(), own[kept])
        return pa.table([pa.array(x.astype(np.int64)) for x in (*ids, total[kept])], ["first", "second", "third", "a"])

    return runs.groupBy("quotient").applyInArrow(merge, "first bigint, second bigint, third bigint, a bigint")


def _score(left: str, right: str) -> Column:
    """How close ``a`` is to all occurrences of both parts, in millionths, rounded down. Exact for up to 38 digits."""
    return F.expr(f"cast(a as decimal(19, 0)) * a * 1000000 div (cast({left} as decimal(19, 0)) * {right})")


def mine_phrases(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two or three words of each language.

    Words are what blanks and tabs separate, with A-Z in lower case; ``.,;:!?`` and line ends part
    phrases. ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all words of the
    language. The score is ``a * a / (l * r)`` in millionths. Phrases that occur fewer than ``least``
    times are left out, and pairs of which ``covered`` percent stand in one longer phrase. A null
    language is ``und``; null texts have no words; repeated rows count each time."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    blocks = staged(_blocks(texts), "word-blocks")
    sizes = blocks.groupBy("lang").agg(F.sum("size").alias("n"))
    own = blocks.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "word"))
    own = own.select("lang", "block", "code", "word.words", "word.counts").where(F.col("words") != BREAK.decode()).withColumnRenamed("words", "word")
    frequent = own.groupBy("lang", "word").agg(F.sum("counts").alias("f")).where(F.col("f") >= least)
    numbered = staged(frequent.withColumn("place", F.monotonically_increasing_id()), "frequent-words")
    # The number of the partition and the place in it are packed as closely as the largest ones allow.
    place, partition = F.col("place").bitwiseAND((1 << 33) - 1), F.shiftright("place", 33)
    last, parts = numbered.agg(F.max(place), F.max(partition)).first()
    per_part = (last or 0) + 1
    vocabulary = numbered.select("lang", "word", "f", (partition * per_part + place + 1).alias("id"))
    filters = Filters((((parts or 0) + 1) * per_part).bit_length(), 2 * (blocks.agg(F.sum("size")).first()[0] or 0))

    known = (own.join(small_side(vocabulary.select("lang", "word", "id")), ["lang", "word"])
             .groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("known")))
    runs = _runs(blocks.select("block", "codes").join(known, "block").select("codes", "known"), filters)
    grams = staged(_merged(runs, filters, least), "phrases")

    two = grams.where("third = 0").select("first", "second", "a")
    three = grams.where("third > 0")
    longest = (three.select("first", "second", "a").unionByName(three.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
               .groupBy("first", "second").agg(F.max("a").alias("longer")))
    word = lambda at: small_side(vocabulary.select(F.col("id").alias(at), F.col("word").alias(f"{at}_word"), F.col("f").alias(f"{at}_f"), F.col("lang").alias(f"{at}_lang")))
    pairs = (two.join(longest, ["first", "second"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
             .join(word("first"), "first").join(word("second"), "second")
             .select(F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a",
                     F.col("first_f").alias("l"), F.col("second_f").alias("r"), _score("first_f", "second_f").alias("score")))
    both = (three.join(two.withColumnRenamed("a", "head"), ["first", "second"])
            .join(two.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail")), ["second", "third"])
            .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
            .withColumn("early", _score("first_f", "tail")).withColumn("late", _score("head", "third_f")))
    pick = lambda early, late: F.when(F.col("late") < F.col("early"), F.col(late)).otherwise(F.col(early))
    triples = both.select(F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
                          pick("first_f", "head").alias("l"), pick("tail", "third_f").alias("r"), F.least("early", "late").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (pairs.unionByName(triples).withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
