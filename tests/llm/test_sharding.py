"""Shards: no contiguous partition has a smaller largest shard, and slots have no gaps."""

import itertools
import random
from collections import defaultdict

from adlens.llm.sharding import assign_shards, minimax_cuts


def test_cuts_are_as_good_as_the_best_of_all_partitions():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(largest(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        cuts = minimax_cuts(sizes, shards)
        assert cuts == sorted(cuts) and len(cuts) == shards - 1 and largest(cuts) == best


def test_equal_texts_share_a_shard_and_slots_are_gapless(spark):
    rng = random.Random(4)
    rows = [(i, "copied" if i % 3 == 0 else "ä" * rng.randint(0, 90) + str(i)) for i in range(900)]
    rows += [(None, None), (None, None), (901, ""), (5, "again")]
    placed = assign_shards(spark.createDataFrame(rows, "doc_id int, text string"), shards=8).collect()
    assert len(placed) == len(rows)
    slots, size = defaultdict(list), defaultdict(int)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in placed if r["doc_id"] in range(0, 900, 3)}) == 1
    assert max(size.values()) <= 1.1 * sum(size.values()) / 8 + 7 * 300
    assert assign_shards(spark.createDataFrame([], "doc_id int, text string")).count() == 0
