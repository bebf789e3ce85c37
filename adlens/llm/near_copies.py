"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The join is a product of the sparse incidence matrix (documents by n-grams) with its own
transpose, from which only blocks that can reach the similarity are worked out:

1. Equal sets are one row of the matrix from then on.
2. Sets of similar size that can be alike enough agree wholly on a number of ranges of
   n-gram hashes. Rows that agree with others on fewer ranges drop out.
3. In any fixed order of n-grams, similar rows share one among their first ones, so only those
   are compared. Widespread n-grams, which a sample shows, come last in the order.
4. Every row is multiplied with the plainest row that shares such an n-gram. Rows that this
   connects need no further product with each other.
5. The rest is multiplied in tiles of bounded size. Each adds up the overlaps of its rows slab by
   slab, discards pairs below the bound that their sizes set, and returns links alone.

The result is exact up to 64-bit hash collisions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adlens.llm.words import BASE, STEP, mixed, pieces, shingle_sets, words_of
from adlens.operators.graph import connected_components
from adlens.operators.lookup import small_side
from adlens.sinks.history import remove_own_folder
from adlens.sinks.tables import staged


#: Bits for the number of ranges that a set must share; higher numbers count as the highest.
NEED_BITS = 10
#: Signatures that a task packs at a time.
PACKED_MARKS = 1 << 20
#: N-grams that a tile should hold, and that one step of its product covers.
TILE_GRAMS = 1 << 13
SLAB_GRAMS = 1 << 12
#: N-grams that a task puts in order at a time; a larger set is ordered alone.
ORDERED_GRAMS = 1 << 18
#: N-grams that linked sets must share among their first ones, if they hold so many.
SHARED_GRAMS = 4
#: N-grams of the sample that shows which are widespread, and how many of those are told apart.
SAMPLED_GRAMS = 4_000_000
WIDESPREAD = 200_000


@lru_cache(maxsize=None)
def size_levels(largest: int, percent: int) -> list[int]:
    """Where each size level begins. Sets that can link lie in one level or in two adjacent ones."""
    levels = [1, 2]
    while levels[-1] <= largest:
        levels.append(max(levels[-1] + 1, (levels[-1] - 1) * 100 // percent + 1))
    return levels


@lru_cache(maxsize=None)
def ranges_of(smallest: int, largest: int, percent: int) -> tuple[int, int]:
    """``(ranges, spare)`` for sets of these sizes: linked sets differ in at most
    ``ranges - 1 - spare`` ranges, so they agree on ``spare + 1`` at least."""
    differ = 2 * largest * (100 - percent) // (100 + percent)
    spare = 0
    for _ in range(8):
        empty = (differ + 1 + spare) * math.exp(-smallest / (differ + 1 + spare))
        spare = 1 + math.ceil(empty + 3 * math.sqrt(empty))
    return (differ + 1 + spare, spare) if differ else (0, 0)


def range_signatures(grams: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """For a sorted set's own size level and for the next: a hash of what it holds in each range of hash values,
    and on how many of those it agrees with any set that links there. Empty ranges count only where a set has so
    many that it may agree on no other."""
    levels = size_levels(1 << max(4, len(grams).bit_length() + 1), percent)
    own = int(np.searchsorted(levels, len(grams), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams ^ STEP))])
    found = []
    for level in (own, own + 1):
        ranges, spare = ranges_of(levels[max(level - 1, 0)], levels[level + 1] - 1, percent)
        if not ranges:
            continue
        number = np.arange(ranges, dtype=np.uint64)
        cut = np.append(np.searchsorted(grams, number * np.uint64((1 << 64) // ranges)), len(grams))
        cut[0] = 0
        marks = mixed((sums[cut[1:]] - sums[cut[:-1]]) * BASE + number * STEP + np.uint64(level))
        filled = cut[1:] > cut[:-1]
        empty = int(ranges - filled.sum())
        # Of the ``spare + 1`` ranges that linked sets agree on, at most the empty ones are left out.
        found.append((marks, 1) if empty > spare else (marks[filled], spare + 1 - empty))
    return found


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _class_hash(grams: np.ndarray) -> np.uint64:
    return mixed(grams).sum(dtype=np.uint64)


def _classes(docs: DataFrame, words: int) -> DataFrame:
    """``(id, n, high, low)``: the size of each set and 128 bits that tell sets apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = list(shingle_sets(words_of(part.column("text")), words))
                low = [int(mixed(s ^ BASE).sum(dtype=np.uint64)) for s in sets]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                                                  _signed([int(_class_hash(s)) for s in sets]), _signed(low)], ["id", "n", "high", "low"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, high bigint, low bigint")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``(id, grams)``: the n-gram hashes of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = list(shingle_sets(words_of(part.column("text")), words))
                yield pa.RecordBatch.from_arrays([part.column("id"), _lists(sets)], ["id", "grams"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, grams array<bigint>")


def _agreeing(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(short)``: the class hashes, less their last ``NEED_BITS + 1`` bits, of the sets that agree with different ones
    on as many ranges as a link takes. Sets that merely share a passage agree on a few at most.

    Signatures travel as packed arrays, one for each bucket of hash values, which takes a third of the room that a
    row for each would. Instead of its last bits, each hash carries the level and how many agreements a link takes."""
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = (1 << NEED_BITS) - 1

    def packed(marks: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        mark, owner = np.concatenate(marks), np.concatenate(owners)
        bucket = (mark % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((owner, mark, bucket))
        mark, owner, bucket = mark[order], owner[order], bucket[order]
        new = np.append(True, (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1]))  # copies count once
        mark, owner, bucket = (mark[new] >> np.uint64(32)).astype(np.uint32), owner[new], bucket[new]
        cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
        spans = list(zip(cuts.tolist(), cuts[1:].tolist()))
        return pa.RecordBatch.from_arrays([
            pa.array(bucket[cuts[:-1]]), pa.array([mark[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([owner[a:b].tobytes() for a, b in spans], pa.binary())], ["bucket", "marks", "owners"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, owners, size = [], [], 0
        for batch in batches:
            for part in pieces(batch, "text"):
                for grams in shingle_sets(words_of(part.column("text")), words):
                    short = int(_class_hash(grams)) >> NEED_BITS + 1 if len(grams) else 0
                    for level, (found, need) in enumerate(range_signatures(grams, percent) if len(grams) else []):
                        marks.append(found)
                        owners.append(np.full(len(found), (short << 1 | level) << NEED_BITS | min(need, most), np.uint64))
                        size += len(found)
                if size > PACKED_MARKS:
                    yield packed(marks, owners)
                    marks, owners, size = [], [], 0
        if size:
            yield packed(marks, owners)

    def shared(table: pa.Table) -> pa.Table:
        mark, owner = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("marks", np.uint32), ("owners", np.uint64)))
        order = np.lexsort((owner, mark))
        mark, owner = mark[order], owner[order]
        new = np.append(True, (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1]))
        mark, owner = mark[new], owner[new]
        same = mark[1:] == mark[:-1]
        owner, times = np.unique(owner[np.append(False, same) | np.append(same, False)], return_counts=True)
        return pa.table({"owner": pa.array(owner.view(np.int64)), "times": pa.array(times)})

    return (docs.select("text").mapInArrow(spread, "bucket bigint, marks binary, owners binary")
            .groupBy("bucket").applyInArrow(shared, "owner bigint, times bigint")
            .groupBy("owner").agg(F.sum("times").alias("times")).where(F.col("times") >= F.col("owner").bitwiseAND(F.lit(most)))
            .select(F.shiftright("owner", NEED_BITS + 1).alias("short")).distinct())


def _widespread(sets: DataFrame) -> np.ndarray:
    """The n-grams that several of a sample of sets hold, commonest last; ``WIDESPREAD`` at most.

    They only decide in which order n-grams are compared, never whether."""
    share = min(1.0, SAMPLED_GRAMS / (sets.agg(F.sum(F.size("grams"))).first()[0] or 1))
    sample = sets.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    common = (sample.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("m")).where("m > 2")
              .orderBy(F.desc("m"), "gram").limit(WIDESPREAD).toArrow())
    return common["gram"].to_numpy()[::-1].view(np.uint64)


def _first_grams(sets: DataFrame, percent: int) -> DataFrame:
    """``(gram, id, n, first)``: of each set the ``first`` n-grams in order. Linked sets share ``SHARED_GRAMS`` of
    them, or as many as they share at all."""
    common = _widespread(sets)
    by_gram = np.argsort(common)
    known = common[by_gram]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("grams")
        grams, sizes = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()
        owner, rank = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(grams), np.int64)
        if len(known):
            place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            rank = np.where(known[place] == grams, by_gram[place] + 1, 0)
        order = np.lexsort((grams, rank, owner))
        first = np.minimum(sizes, sizes - -(-sizes * percent // 100) + SHARED_GRAMS)
        kept = order[np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < first[owner]]
        own = owner[kept]
        return pa.RecordBatch.from_arrays([pa.array(grams[kept].view(np.int64)), batch.column("id").take(pa.array(own)),
                                           pa.array(sizes[own], pa.int64()), pa.array(first[own], pa.int64())], ["gram", "id", "n", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(batch.column("grams").value_lengths().to_numpy(), dtype=np.int64) // ORDERED_GRAMS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield cut(batch.slice(a, b - a))

    return sets.mapInArrow(run, f"gram bigint, id {sets.schema['id'].dataType.simpleString()}, n bigint, first bigint")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose overlap reaches the similarity."""
    left = sets.select(F.col("id").alias("src"), F.col("grams").alias("a"))
    right = sets.select(F.col("id").alias("dst"), F.col("grams").alias("b"))
    both = F.size("a") + F.size("b")
    return (pairs.join(left, "src").join(right, "dst")
            .withColumn("overlap", F.size(F.array_intersect("a", "b")))
            .where(F.col("overlap") * (100 + percent) >= both * percent).select("src", "dst"))


def overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many n-grams each row of ``left`` shares with each row of ``right``, added up over slabs of n-grams."""
    sides = []
    for rows in (left, right):
        sides.append((rows.flatten().to_numpy(), np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())))
    shared = np.intersect1d(sides[0][0], sides[1][0])
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), SLAB_GRAMS):
        slab, matrices = shared[start:start + SLAB_GRAMS], []
        for (grams, owner), rows in zip(sides, (left, right)):
            place = np.minimum(np.searchsorted(slab, grams), len(slab) - 1)
            held = slab[place] == grams
            matrices.append(np.zeros((len(rows), len(slab)), np.float32))
            matrices[-1][owner[held], place[held]] = 1
        total += matrices[0] @ matrices[1].T
    return total


def _tiles(blocks: DataFrame, hubs: DataFrame, joined: DataFrame, sets: DataFrame, percent: int, made: list[str]) -> DataFrame:
    """``(src, dst)``: the links between sets that ``joined`` does not connect yet, from products of tiles.

    A tile holds sets of one component, or unconnected ones that share a hub."""
    rows = (sets.select("id", F.size("grams").alias("n")).join(joined, "id", "left").join(hubs, "id", "left")
            .select("id", "n", F.coalesce("component", "id").alias("component"), F.coalesce("component", "hub", "id").alias("home")))
    sizes = rows.groupBy("home").agg(F.ceil(F.sum("n") / TILE_GRAMS).alias("tiles"))
    placed = staged(rows.join(sizes, "home").select("id", "n", "component", F.struct("home", F.pmod(F.xxhash64("id"), "tiles").alias("part")).alias("tile")),
                    "shingle-places", made)

    held = (blocks.select("gram", "id", "row").join(placed, "id").groupBy("gram", "tile")
            .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.min("row.alone").alias("alone"), F.min("component").alias("low"), F.max("component").alias("high")))
    held = staged(held, "shingle-tiles", made)
    open_grams = held.groupBy("gram").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l <> h").select("gram")
    held = held.join(open_grams, "gram")
    a, b = held.alias("a"), held.alias("b")
    apart = (F.col("a.low") != F.col("a.high")) | (F.col("b.low") != F.col("b.high")) | (F.col("a.low") != F.col("b.low"))
    fits = ((F.col("a.most") * 100 >= F.col("b.least") * percent) & (F.col("b.most") * 100 >= F.col("a.least") * percent)
            & ((F.col("a.alone") + F.col("b.alone")) * (100 + percent) <= (F.col("a.most") + F.col("b.most")) * (100 - percent)))
    need = F.least(F.lit(SHARED_GRAMS), F.ceil(F.min(F.least("a.least", "b.least")) * percent / 100))
    pairs = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.tile") <= F.col("b.tile")) & apart & fits)
             .groupBy(F.col("a.tile").alias("tile"), F.col("b.tile").alias("other")).agg(F.count("*").alias("shared"), need.alias("need"))
             .where("shared >= need").select("tile", "other"))
    pairs = staged(pairs, "shingle-tile-pairs", made)
    used = pairs.select("tile").unionByName(pairs.select(F.col("other").alias("tile"))).distinct()
    tiles = staged(placed.join(used, "tile").join(sets, "id").groupBy("tile").agg(F.collect_list(F.struct("id", "component", "grams")).alias("rows")),
                   "shingle-tile-rows", made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("rows"), batch.column("others")):
                left, right = left.values, right.values
                count = overlaps(left.field("grams"), right.field("grams"))
                n = [side.field("grams").value_lengths().to_numpy().astype(np.int64) for side in (left, right)]
                i, j = np.nonzero(count.astype(np.int64) * (100 + percent) >= np.add.outer(*n) * percent)
                names = pa.concat_arrays([left.field("component"), right.field("component")]).dictionary_encode().indices.to_numpy()
                new = names[i] != names[len(left) + j]
                # One link between two components is enough.
                _, once = np.unique(names[i[new]].astype(np.int64) * len(names) + names[len(left) + j[new]], return_index=True)
                yield pa.RecordBatch.from_arrays([left.field("id").take(pa.array(i[new][once])), right.field("id").take(pa.array(j[new][once]))], ["src", "dst"])

    kind = sets.schema["id"].dataType.simpleString()
    own = pairs.where("tile = other").join(tiles, "tile").select("rows", F.col("rows").alias("others"))
    across = (pairs.where("tile <> other").join(tiles, "tile")
              .join(tiles.withColumnsRenamed({"tile": "other", "rows": "others"}), "other").select("rows", "others"))
    return (own.unionByName(across).mapInArrow(run, f"src {kind}, dst {kind}"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` or more. ``component_id`` is the smallest ID that links lead to, itself
    included. A text of fewer words is one shingle. Null, empty and blank texts have none and
    link with nothing; a row without an ID has no component. Rows with equal IDs each stay."""
    made: list[str] = []
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = staged(_classes(texts, words), "shingle-sizes")
    reps = staged(rows.where((F.col("n") > 0) & F.col("id").isNotNull()).groupBy("high", "low", "n")
                  .agg(F.min("id").alias("id")), "shingle-classes")
    # Written first, its size is known: while it is small, the texts need no shuffle.
    maybe = staged(reps.withColumn("short", F.shiftright("high", NEED_BITS + 1)).join(_agreeing(texts, words, percent), "short", "left_semi").select("id"), "shingle-maybe", made)
    sets = staged(_sets(texts.join(small_side(maybe), "id", "left_semi"), words), "shingle-sets", made)

    ordered: list[str] = []
    first = staged(_first_grams(sets, percent), "shingle-grams", ordered)
    several = first.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1").select("gram")
    # The fewer of its n-grams a set has to itself, the plainer it is. They also bound what a pair can share.
    alone = F.col("first") - F.count("*").over(Window.partitionBy("id"))
    blocks = staged(first.join(several, "gram").withColumn("alone", alone).select("gram", "id", F.struct("alone", "id", "n").alias("row")), "shingle-blocks", made)
    remove_own_folder(docs.sparkSession, *ordered)
    stars = blocks.join(blocks.groupBy("gram").agg(F.min("row").alias("hub")), "gram").where("row.id <> hub.id").select("row", "hub").distinct()
    stars = staged(stars, "shingle-stars", made)
    n, other = F.col("row.n"), F.col("hub.n")
    fits = ((F.least(n, other) * 100 >= F.greatest(n, other) * percent)
            & ((F.col("row.alone") + F.col("hub.alone")) * (100 + percent) <= (n + other) * (100 - percent)))
    pairs = stars.where(fits).select(F.least("row.id", "hub.id").alias("src"), F.greatest("row.id", "hub.id").alias("dst")).distinct()
    links = staged(_linked(pairs, sets, percent), "shingle-links", made)
    hubs = stars.groupBy("row.id").agg(F.min("hub").alias("hub")).select("id", F.col("hub.id").alias("hub"))
    more = staged(_tiles(blocks, hubs, connected_components(links), sets, percent, made), "shingle-links", made)
    joined = connected_components(links.unionByName(more)).checkpoint()
    for path in made:
        remove_own_folder(docs.sparkSession, path)

    # The join below is on fewer columns than `reps` was grouped by, so both sides are dealt anew
    # and Spark can split a much copied text.
    named = reps.join(joined, "id", "left").select("high", "low", F.coalesce("component", "id").alias("component_id"))
    known = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(named, ["high", "low"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), known.alias("component_id"))
