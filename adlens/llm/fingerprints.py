"""Bottom-k fingerprints of texts.

A text's shingles are its runs of five words. Each is hashed to 32 bits, and the ``k``
smallest distinct hashes are the fingerprint. Fingerprints of two parts merge into that
of the whole, and give estimates of resemblance, containment and the number of distinct
shingles. All functions build column expressions, so they run inside Spark's own tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

K = 128
SHINGLE_WORDS = 5
SPAN = float(1 << 32)
DOCS_PER_BLOCK = 512
MAX_BLOCKS = 1 << 14


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, k: int = K, words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest shingle hashes of ``text`` in order, as an array of int.

    Words are what white space separates, in lower case. A text of fewer words is one
    shingle. A null or blank text has an empty fingerprint."""
    def sketch(parts: Column) -> Column:
        hashes = F.transform(parts, lambda _, i: F.hash(F.slice(parts, i + 1, words)))
        whole = F.slice(hashes, 1, F.greatest(F.size(parts) - (words - 1), F.lit(1)))
        return F.when(parts[0] == "", F.array().cast("array<int>")).otherwise(_smallest(whole, k))

    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))
    return _let(F.split(plain, " "), sketch)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts taken together."""
    return _smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two shingle sets; 1 for two empty ones."""
    shared = F.array_intersect(a, b)
    return _let(merged(a, b, k), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(union, shared)) / F.size(union)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(a, -1).cast("double") + SPAN / 2 + 1) / SPAN
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first set's shingles that the second set holds; 1 if it has none."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by ``id_col``; the first follows the last.

    Rows are dealt into blocks of neighbouring IDs. Each block also gets a copy of the row
    that begins the next one, so no block needs to see another. Null IDs come first."""
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(key.cast("double").alias("at"))
    blocks = min(MAX_BLOCKS, max(1, ids.count() // DOCS_PER_BLOCK))
    found = ids.stat.approxQuantile("at", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    splits = [float("-inf"), *sorted(set(found) or {0.0}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="block").transform(
        docs.select(id_col, *columns, key.alias("key"), key.cast("double").alias("at")))

    # One row per block, MAX_BLOCKS at most.
    firsts = dealt.groupBy("block").agg(F.min("key").alias("key"))
    order = Window.orderBy("block")
    ring = firsts.select(
        "key", F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy())).alias("before"),
        F.lag("block").over(order).isNull().alias("around"))
    own = F.struct(F.col("block").alias("block"), F.lit(0).alias("copy"))
    copy = F.struct(F.col("before").alias("block"), F.when(F.col("around"), 2).otherwise(1).alias("copy"))
    rows = (dealt.join(F.broadcast(ring), "key", "left")
            .withColumn("place", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))))
            .select(id_col, *columns, "key", "place.*"))
    following = Window.partitionBy("block").orderBy(F.col("copy") > 0, "key", "copy")
    return (rows.select(id_col, *columns, "copy", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
            .where(F.col("copy") == 0).drop("copy"))


def fingerprint_edits(docs: DataFrame, k: int = K, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness.

    The edit replaces the last quarter of a text, rounded down to whole characters, by as
    many characters from the start of the next text. A null text counts as an empty one;
    a lone document follows itself. An empty table gives no rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(id_col, text.alias("text")).withColumn("sketch", fingerprint(F.col("text"), k))
    pairs = with_next(own, id_col, ["text", "sketch"])
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    both = pairs.select(id_col, n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    both = both.withColumn("edited_sketch", fingerprint(F.col("edited"), k))
    shown = lambda c: F.concat_ws(",", F.col(c).cast("array<string>"))
    return both.select(
        id_col, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        shown("sketch").alias("fingerprint"), shown("edited_sketch").alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
        distinct_shingles(F.col("sketch"), k).alias("distinct_shingles"))
