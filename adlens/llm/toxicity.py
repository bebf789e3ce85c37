"""Toxic passages of texts, and how sure they make a document toxic.

Every word has a log-odds of toxic against clean text. Its estimate has a Dirichlet prior
centred on words with the same beginning, and theirs one centred on all words, so an unseen
inflection of a known word counts. Copies of a text must not teach their chance words, so a
word counts at most as often as it follows different words. A linear scan finds the passages whose summed log-odds
are highest. In clean text the best sum of ``n`` words follows an extreme-value law,
which turns the sums of long and short documents into one scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import Words, mixed, pieces, words_of

BUCKETS = 1 << 19
STEM_BYTES = 4
PRIOR_WORDS = 2.0
#: Share of clean documents that may reach the score at which a document counts as toxic.
FALSE_ALARMS = 0.005
TOXIC_SCORE = 0.7


class ToxicityModel(NamedTuple):
    """Word counts by hash bucket, and the extreme-value law of clean text."""

    toxic: np.ndarray
    seen: np.ndarray
    stem_share: np.ndarray
    base: float
    drift: float
    scale: float
    location: float


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and that of its beginning."""
    stem, end = np.zeros(len(words.starts), np.uint64), words.ends
    for k in range(STEM_BYTES):
        at = np.minimum(words.starts + k, end - 1)
        stem = stem * np.uint64(257) + np.where(words.starts + k < end, words.data[at] | 0x20, 0).astype(np.uint64)
    return ((words.hashes % np.uint64(BUCKETS)).astype(np.int64),
            (mixed(stem) % np.uint64(BUCKETS)).astype(np.int64))


def _log_odds(words: Words, model: ToxicityModel) -> np.ndarray:
    word, stem = _buckets(words)
    share = (model.toxic[word] + PRIOR_WORDS * model.stem_share[stem]) / (model.seen[word] + PRIOR_WORDS)
    return np.log(share / (1 - share)) - model.base


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (kind, bucket) over a whole partition: kind 0 words, 1 beginnings. ``contexts``
    has one of 64 bits for each preceding word, chosen by its hash."""
    counts = np.zeros((2, 2, BUCKETS), np.int64)
    contexts = np.zeros((2, BUCKETS), np.uint64)
    for batch in batches:
        for part in pieces(batch, "text"):
            words = words_of(part.column("text"))
            label = np.repeat(part.column("label").to_numpy(), np.diff(words.first))
            before = np.concatenate([np.zeros(min(1, len(label)), np.uint64), words.hashes[:-1]])
            bits = np.uint64(1) << (before % np.uint64(64))
            for kind, bucket in enumerate(_buckets(words)):
                np.bitwise_or.at(contexts[kind], bucket, bits)
                for value in (0, 1):
                    counts[kind, value] += np.bincount(bucket[label == value], minlength=BUCKETS)
    kind, bucket = np.nonzero(counts.sum(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(bucket), pa.array(counts[kind, 0, bucket]),
                                      pa.array(counts[kind, 1, bucket]), pa.array(contexts[kind, bucket].view(np.int64))],
                                     ["kind", "bucket", "clean", "toxic", "contexts"])


def best_passage(scores: np.ndarray) -> tuple[float, int, int]:
    """The highest sum of neighbouring ``scores``, and where it begins and ends; (0, 0, 0) if none is positive."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    gain = total - np.minimum.accumulate(total)
    end = int(np.argmax(gain))
    if gain[end] <= 0:
        return 0.0, 0, 0
    return float(gain[end]), int(np.argmin(total[:end + 1])), end


def passages(scores: np.ndarray, least: float) -> list[tuple[float, int, int]]:
    """All separate passages that sum to over ``least``, in order: the best one, then the best
    of what lies on each side of it, and so on.

    One pass finds them (Ruzzo and Tompa, 1999). Each run of positive scores is a candidate with the
    sums before and after it. It takes in earlier ones as long as that raises its sum; a candidate
    remembers the last one that began lower, so none is looked at twice in vain."""
    if not len(scores):
        return []
    edges = np.flatnonzero(np.diff(scores > 0)) + 1
    starts = np.append(0, edges)
    after = np.cumsum(np.add.reduceat(scores, starts, dtype=np.float64)).tolist()
    starts = [*starts.tolist(), len(scores)]
    found: list[tuple[int, int, float, float, int]] = []
    for k in range(0 if scores[0] > 0 else 1, len(after), 2):
        start, low, high = starts[k], after[k - 1] if k else 0.0, after[k]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            start, _, low, _, before = found[at]
            del found[at:]
            at = before
        found.append((start, starts[k + 1], low, high, at))
    return [(high - low, start, end) for start, end, low, high, _ in found if high - low > max(least, 0.0)]


def fit_toxicity(rows: DataFrame) -> ToxicityModel:
    """Learns from ``(text, label)``, where label 1 is toxic. Rows with another label or none are left out.

    All rows are counted in Spark; the driver gets at most two times ``BUCKETS`` counts."""
    rows = rows.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("int").alias("label"))
    table = (rows.mapInArrow(_count, "kind bigint, bucket bigint, clean bigint, toxic bigint, contexts bigint")
             .groupBy("kind", "bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                            F.bit_count(F.bit_or("contexts")).alias("contexts")).toArrow().to_pandas())
    share = (table.toxic.sum() + 1) / (table.toxic.sum() + table.clean.sum() + 2)
    # How many different words came before, from the share of bits that are still free.
    different = -64 * np.log(1 - np.minimum(table.contexts, 63.5) / 64)
    total = table.toxic + table.clean
    weight = np.minimum(1, different / total)
    toxic, seen = np.zeros((2, BUCKETS), np.float32), np.zeros((2, BUCKETS), np.float32)
    toxic[table.kind, table.bucket] = table.toxic * weight
    seen[table.kind, table.bucket] = total * weight
    stems = ((toxic[1] + PRIOR_WORDS * share) / (seen[1] + PRIOR_WORDS)).astype(np.float32)
    model = ToxicityModel(toxic[0], seen[0], stems, float(np.log(share / (1 - share))), 0.0, 1.0, 0.0)

    def clean_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = words_of(part.column("text"))
                odds = _log_odds(words, model)
                spans = [(a, b) for a, b in zip(words.first, words.first[1:]) if b > a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([float(np.exp(odds[a:b]).mean()) for a, b in spans], pa.float64()),
                    pa.array([float(odds[a:b].std()) for a, b in spans], pa.float64()),
                    pa.array([math.log(b - a) for a, b in spans], pa.float64()),
                    pa.array([best_passage(odds[a:b] - model.drift)[0] for a, b in spans], pa.float64())],
                    ["ratio", "spread", "size", "best"])

    clean, shape = rows.where("label = 0"), "ratio double, spread double, size double, best double"
    # The mean log-odds of clean text has to lie below 0 for passages to end.
    first = clean.mapInArrow(clean_best, shape).agg(F.avg("ratio").alias("ratio"), F.avg("spread").alias("spread")).first()
    model = model._replace(drift=math.log(max(first.ratio or 1.0, 1.0)) + (first.spread or 0.0))
    law = (clean.mapInArrow(clean_best, shape)
           .agg(F.stddev("best").alias("spread"), F.avg("best").alias("best"), F.avg("size").alias("size")).first())
    scale = math.pi / math.sqrt(6) / max(law.spread or 0.0, 0.5)
    return model._replace(scale=scale, location=scale * (law.best or 0.0) - 0.5772 - (law.size or 0.0))


def _document_score(excess: float) -> float:
    """From 0 to 1; ``TOXIC_SCORE`` at an excess of 0."""
    return math.exp(math.log(TOXIC_SCORE) * math.exp(min(-excess, 50.0)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, passages)`` for every row: the passages that stand out, as characters
    ``start`` to ``end`` (exclusive) with their summed log-odds, and a score from 0 to 1.

    Null, empty and blank texts score 0 and have no passages."""
    rare = model.location - math.log(-math.log(1 - FALSE_ALARMS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = words_of(part.column("text"))
                odds = _log_odds(words, model) - model.drift
                scores, spans = [], []
                for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
                    level = rare + math.log(max(b - a, 1))  # what hardly any clean text of this length reaches
                    found = passages(odds[a:b], level / model.scale) if b > a else []
                    excess = sum(model.scale * v - level for v, _, _ in found)
                    if not found and b > a:
                        excess = model.scale * best_passage(odds[a:b])[0] - level
                    scores.append(_document_score(excess) if b > a else 0.0)
                    spans.append([_characters(words, i, a + s, a + e, v) for v, s, e in found])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                                 ["id", "score", "passages"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, score double, " \
            "passages array<struct<start: bigint, end: bigint, log_odds: double>>"
    return texts.mapInArrow(run, shape).withColumnRenamed("id", id_col)


def _characters(words: Words, row: int, first: int, last: int, value: float) -> dict:
    begin, start, end = words.offsets[row], words.starts[first], words.ends[last - 1]
    before = int(np.count_nonzero(words.data[begin:start] & 0xC0 != 0x80))
    return {"start": before, "end": before + int(np.count_nonzero(words.data[start:end] & 0xC0 != 0x80)), "log_odds": value}
