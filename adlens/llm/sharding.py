"""Even shards of a corpus that keep equal texts together.

Texts fall into hash cells, so that equal texts always share one. Cells are the atomic
groups: they are laid out in order and cut into contiguous runs, one run per shard. The
cuts minimise the size of the largest shard. A binary search finds the smallest capacity
for which filling shards greedily needs no more shards than allowed. Only the cell sizes,
a fixed number of them, reach the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adlens.sinks.tables import staged

CELLS = 1 << 16
STRIPES = 1 << 10


def _reach(ends: list[int], start: int, capacity: int) -> int:
    """How many leading groups fit when those from ``start`` on may fill ``capacity``."""
    filled = ends[start - 1] if start else 0
    return bisect_right(ends, filled + capacity)


def _fits(ends: list[int], start: int, shards: int, capacity: int) -> bool:
    for _ in range(shards):
        start = _reach(ends, start, capacity)
    return start == len(ends)


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard after the first, for ``sizes`` in order.

    No contiguous partition has a smaller largest shard. Within that capacity each cut
    lies as near as it can to an equal share of what is left, so an outsized group does
    not leave later shards empty."""
    ends = list(accumulate(sizes))
    total = ends[-1] if ends else 0
    low, high = max(sizes, default=0), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, 0, shards, middle) else (middle + 1, high)
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        done = ends[start - 1] if start else 0
        most = _reach(ends, start, low)
        goal = done + (total - done) / (left + 1)
        cut = min(bisect_right(ends, goal), most)
        if cut < most and ends[cut] - goal < goal - (ends[cut - 1] if cut else 0):
            cut += 1
        start = cut if _fits(ends, cut, left, low) else most
        cuts.append(start)
    return cuts


def _cell(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1. ``slot`` numbers the rows of a shard from 0
    without gaps. A null text counts as an empty one, repeated and null IDs keep a row and a
    slot each, and an empty table gives no rows. A text that holds more than an equal share
    of all bytes stays whole in one shard, and the others share the rest evenly."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), _cell(text).alias("cell"),
        F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text)), F.lit(STRIPES)).cast("int").alias("stripe"),
    ), "shard-rows")

    loads = {r["cell"]: r["load"] for r in
             rows.groupBy("cell").agg(F.sum("size").alias("load")).collect()}
    cuts = minimax_cuts([loads.get(c, 0) for c in range(CELLS)], shards)
    shard = sum((F.when(F.col("cell") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))

    # Rows are numbered by stripe, not by text, so that a much copied text is numbered in parallel.
    stripes = placed.groupBy("shard", "stripe").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stripes.select("shard", "stripe", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "stripe").orderBy(id_col, "size", "text_crc32")
    return (placed.withColumn("n", F.row_number().over(within))
            .join(F.broadcast(offsets), ["shard", "stripe"])  # at most shards * STRIPES rows
            .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("n") - 1).alias("slot")))
