"""Identity-graph jobs, each a function of (spark, base_dir): edges, merged identities
and profiles per merged identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import graph
from adlens.operators.tags import ALL_FAMILIES, event_tag_rows, sum_tags
from adlens.operators.identity import with_user_key
from adlens.operators.lookup import spread_join
from adlens.plans.profiles import recorded, tag_inputs
from adlens.schema import ID_COLUMNS
from adlens.session import checkpoint_root
from adlens.sources.tables import BID_EVENTS, read_table


def _id_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BID_EVENTS).select(*ID_COLUMNS)


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct links from each event's primary ID to each of its IDs."""
    return graph.identity_edges(_id_events(spark, base_dir))


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    edges = graph.identity_edges(_id_events(spark, base_dir)).checkpoint()
    return graph.connected_components(edges)


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device ID with the smallest ID of its connected identity."""
    return _labels(spark, base_dir)


def identity_component_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member count and sorted member IDs of each merged identity."""
    return graph.component_members(_labels(spark, base_dir))


def identity_component_member_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The members of each merged identity, one row per member."""
    return graph.member_rows(_labels(spark, base_dir))


def identity_component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged identities per size, with the identified events they hold."""
    return graph.component_sizes(_labels(spark, base_dir), _id_events(spark, base_dir))


def unified_profiles(spark: SparkSession, base_dir: str, day: str | None = None,
                     history: str | None = None) -> DataFrame:
    """One tag profile per merged identity, keyed by its label.

    Tags are first summed per primary ID (each event counted once, under its
    first ID), every member ID is added as a weight-0 tag, and the sums are then
    relabelled to their component and summed again. The
    serialized profiles are recorded for the day."""
    checkpoint_root(spark)
    events = read_table(spark, base_dir, BID_EVENTS)
    edges = graph.identity_edges(events.select(*ID_COLUMNS)).checkpoint()
    labels = graph.connected_components(edges)
    per_primary = sum_tags(event_tag_rows(with_user_key(events),
                                          tag_inputs(spark, base_dir, ALL_FAMILIES), ALL_FAMILIES))
    members = edges.select(F.col("src").alias("user_key"), F.col("dst").alias("tag"),
                           F.lit(0).cast("long").alias("weight"))
    rows = per_primary.unionByName(members)
    relabelled = spread_join(rows, labels.withColumnRenamed("id", "user_key"), "user_key").select(
        F.col("component").alias("user_key"), "tag", "weight")
    return recorded(sum_tags(relabelled), day, history)
