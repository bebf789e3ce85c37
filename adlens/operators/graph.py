"""The identity graph and its connected components.

Vertices are user-key strings; two IDs are linked when they occur on the same
event. Components are found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014): each round is a few aggregates and joins over the edge list, the
number of rounds grows with the logarithm of the component diameter, and no
component is ever gathered into one task. Each round's edges are checkpointed to
the shared checkpoint folder, so lineage stays short and a lost executor only
repeats the current round.

Labels are the smallest member ID in code point order (Spark compares strings
by their UTF-8 bytes, which orders code points the same way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.identity import all_user_keys
from adlens.operators.lookup import spread_join
from adlens.session import checkpoint_root

MAX_ROUNDS = 64


def event_ids(events: DataFrame) -> DataFrame:
    """``ids`` (all user keys, priority order) of each identified event."""
    return events.select(all_user_keys().alias("ids")).where(F.size("ids") > 0)


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: from each event's first ID to each of its IDs, itself included."""
    ids = event_ids(events)
    return ids.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst")).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` with ``a > b``, no self-loops, no repeats."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest ID of that node's neighbourhood.

    Repeated links are left in; the small-star step that always follows removes them."""
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (spread_join(sym.where(F.col("v") > F.col("u")), m, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    linked = (spread_join(e, m, "a").where(F.col("b") != F.col("m"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return linked.unionByName(m.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent."""
    roles = e.select(F.col("a").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")) \
        .unionByName(e.select(F.col("b").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
    per = roles.groupBy("n").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    return per.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges`` (``src``, ``dst``), the label being
    the smallest ID of its component. Self-loops only add their vertex."""
    checkpoint_root(edges.sparkSession)
    vertices = (edges.select(F.col("src").alias("id"))
                .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    e = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        if not _is_star_forest(e):
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return (vertices.join(parent, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_members(labels: DataFrame) -> DataFrame:
    """``(component, member_count, members)`` with members sorted in code point order.

    The member list of a giant component is one array value; ``member_rows`` gives
    the same content one row per member for consumers that must not hold it whole."""
    return labels.groupBy("component").agg(
        F.count("*").alias("member_count"), F.sort_array(F.collect_list("id")).alias("members"))


def member_rows(labels: DataFrame) -> DataFrame:
    """``(component, member_count, member)``, one row per member."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("member_count"))
    return spread_join(labels, sizes, "component").select("component", "member_count",
                                                  F.col("id").alias("member"))


def component_sizes(labels: DataFrame, events: DataFrame) -> DataFrame:
    """``(member_count, components, events)``: components per size, and the identified
    event rows whose IDs fall in components of that size."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("member_count"))
    per_size = sizes.groupBy("member_count").agg(F.count("*").alias("components"))
    firsts = (event_ids(events).groupBy(F.col("ids")[0].alias("id"))
              .agg(F.count("*").alias("n")))
    # Events are summed per identity first, so a giant identity is one row in the join with the sizes.
    ev = (firsts.join(labels, "id").groupBy("component").agg(F.sum("n").alias("n")).join(sizes, "component")
          .groupBy("member_count").agg(F.sum("n").cast("long").alias("events")))
    return (per_size.join(ev, "member_count", "left")
            .select("member_count", "components",
                    F.coalesce("events", F.lit(0).cast("long")).alias("events")))
