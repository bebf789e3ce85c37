"""Importance resampling of a corpus towards good text.

Two generative models of hashed word n-grams are counted: one of the texts that are wanted,
one of the whole corpus. The ratio of their probabilities weighs each document. Adding
Gumbel noise to the logarithm of the weight and taking the ``k`` highest draws ``k`` documents
without replacement, in proportion to their weights.

The weight of a document is that of ``SHARPNESS`` of its average words, so that length alone
neither saves nor condemns it. ``k`` is the number of documents that look wanted, by the
weight that best tells the labelled ones apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import BASE, Words, mixed, pieces, words_of
from adlens.operators.lookup import small_side
from adlens.sinks.tables import staged

BUCKETS = 1 << 19
SMOOTHING = 0.5
#: Words that a weight stands for, and neutral words that each text is counted as having besides its own.
SHARPNESS = 50.0
NEUTRAL_WORDS = 8
BINS = 1 << 12
SORTED_ROWS = 10_000


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs of neighbours, and the text that each belongs to."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pair = np.flatnonzero(text[1:] == text[:-1])
    hashes = np.concatenate([words.hashes, mixed(words.hashes[pair] * BASE + words.hashes[pair + 1])])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[pair]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in pieces(batch, "text"):
            bucket, text = _features(words_of(part.column("text")))
            wanted = part.column("wanted").to_numpy(zero_copy_only=False)[text]
            counts[0] += np.bincount(bucket, minlength=BUCKETS)
            counts[1] += np.bincount(bucket[wanted], minlength=BUCKETS)
    found = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[0, found]), pa.array(counts[1, found])],
                                     ["bucket", "every", "wanted"])


def fit_ratio(rows: DataFrame) -> np.ndarray:
    """The log-ratio of the two models for each bucket, from ``(text, wanted)`` of the whole corpus.

    All rows are counted in Spark; the driver gets ``BUCKETS`` counts at most."""
    table = (rows.mapInArrow(_count, "bucket bigint, every bigint, wanted bigint").groupBy("bucket")
             .agg(F.sum("every").alias("every"), F.sum("wanted").alias("wanted")).toArrow().to_pandas())
    ratio = np.zeros(BUCKETS, np.float32)
    if not table.wanted.any():
        return ratio
    share = lambda n: np.log((n + SMOOTHING) / (n.sum() + SMOOTHING * BUCKETS))
    ratio[table.bucket] = share(table.wanted) - share(table.every)
    return ratio


def weigh(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, log_weight)``: how much likelier each text is among wanted ones than in the corpus.

    Null, empty and blank texts have a null weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words = words_of(part.column("text"))
                bucket, text = _features(words)
                total, size = np.bincount(text, ratio[bucket], minlength=part.num_rows), np.diff(words.first)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(SHARPNESS * total / (size + NEUTRAL_WORDS), mask=size == 0)], ["id", "log_weight"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, log_weight double").withColumnRenamed("id", id_col)


def best_cut(labelled: DataFrame) -> float:
    """The weight that tells ``(log_weight, wanted)`` apart with the fewest errors, from a histogram
    of ``BINS`` bins; in the middle where several do equally well. Without rows it is 0."""
    low, high = labelled.agg(F.min("log_weight"), F.max("log_weight")).first()
    if low is None or low == high:
        return 0.0
    step = (high - low) / BINS
    counts = np.zeros((2, BINS + 1))
    for r in (labelled.where("log_weight is not null").groupBy("wanted", F.floor((F.col("log_weight") - low) / step).alias("bin"))
              .agg(F.count("*").alias("n")).collect()):
        counts[int(r.wanted), r.bin] += r.n
    errors = np.cumsum(counts[1]) - np.cumsum(counts[0]) + counts[0].sum()  # when all up to a bin are rejected
    best = np.flatnonzero(errors == errors.min())
    run = best[:np.argmax(np.diff(best, append=best[-1] + 2) > 1) + 1]
    return float(low + step * (run.mean() + 1))


def _last_of(rows: DataFrame, k: int, id_col: str):
    """The ``k``-th row by ``key``, highest first. Histograms narrow it down to a few rows to sort."""
    while True:
        low, high, n = rows.agg(F.min("key"), F.max("key"), F.count("*")).first()
        if n <= SORTED_ROWS or low == high:
            return rows.orderBy(F.desc("key"), id_col).limit(k).orderBy("key", F.desc(id_col)).first()
        place = F.least(F.floor((F.col("key") - low) / ((high - low) / BINS)), F.lit(BINS - 1))
        for r in sorted(rows.groupBy(place.alias("bin")).agg(F.count("*").alias("n")).collect(), reverse=True):
            if r.n >= k:
                break
            k -= r.n
        rows = rows.where(place == r.bin)


def resample(weights: DataFrame, k: int, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """``(id, log_weight, key, kept)``: ``k`` rows are kept, drawn without replacement by weight.

    The noise comes from a hash of the ID, so a repeated run draws the same rows. Rows without
    a weight are never kept. Rows with equal IDs and weights are kept or left together."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    keyed = weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    last = _last_of(keyed.where("key is not null"), k, id_col) if k > 0 else None
    if last is None:
        return keyed.withColumn("kept", F.lit(False))
    kept = (F.col("key") > last["key"]) | ((F.col("key") == last["key"]) & F.col(id_col).eqNullSafe(F.lit(last[id_col])))
    return keyed.withColumn("kept", F.coalesce(kept, F.lit(False)))


def select_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, log_weight, key, kept)`` for every row of ``docs``.

    ``labels`` has ``(id, wanted)`` for some of them, true or false. Both models are counted over all
    documents. Without a wanted label nothing can be told apart, and all texts that are not
    blank are kept."""
    known = small_side(labels.where("wanted is not null").dropDuplicates([id_col]))
    marked = docs.select(id_col, F.col(text_col).alias("text")).join(known, id_col, "left")
    ratio = fit_ratio(marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted")))
    weights = staged(weigh(docs, ratio, id_col, text_col), "quality-weights")
    cut = best_cut(weights.join(known, id_col).select("log_weight", "wanted")) if ratio.any() else float("-inf")
    return resample(weights, weights.where(F.col("log_weight") >= cut).count(), id_col)
