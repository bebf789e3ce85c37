"""Structured Streaming jobs over the bid-event files.

Each job reads ``bid_events`` as a file stream, keeps its totals in durable
state, and survives restarts. The funnel and profile jobs use Spark's
streaming-aggregation state store in the checkpoint folder. The identity job
keeps its labels as a log of the IDs each batch relabels. Every micro-batch
writes its output through a replay-safe table (see ``state_tables``), so a batch
that is re-run after a failure rewrites the same rows. Each call runs the stream until the files present
now are consumed (``availableNow``) and returns the current result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators import graph
from adlens.operators.funnel import exact_key, measure_aggregates
from adlens.operators.identity import with_user_key
from adlens.operators.lookup import spread_join
from adlens.operators.tags import ALL_FAMILIES, event_tag_rows, serialize_profiles
from adlens.plans.profiles import tag_inputs
from adlens.schema import ID_COLUMNS
from adlens.session import checkpoint_root, work_path
from adlens.sinks.history import store_day_profiles
from adlens.sinks.reports import kpi_schema
from adlens.sources.tables import BID_EVENTS, table_path
from adlens.streaming.source import event_stream
from adlens.streaming.state_tables import read_update_batch, read_update_log, write_update_batch

PROFILE_SCHEMA = T.StructType([T.StructField("user_key", T.StringType()),
                               T.StructField("tag", T.StringType()),
                               T.StructField("weight", T.LongType())])
LABEL_SCHEMA = T.StructType([T.StructField("id", T.StringType()),
                             T.StructField("component", T.StringType())])


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    base = None if (out and checkpoint) else work_path(spark, name)
    return out or f"{base}/table", checkpoint or f"{base}/checkpoint"


def _run(stream: DataFrame, batch_fn, checkpoint: str, mode: str = "update") -> None:
    q = (stream.writeStream.outputMode(mode).foreachBatch(batch_fn)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_funnel(spark: SparkSession, source: str, keys, key_names, out: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running main-rule funnel measures per key over a file stream of bid events."""
    ev = event_stream(spark, source, max_files_per_trigger)
    agg = ev.groupBy(*keys).agg(*measure_aggregates("core"))
    _run(agg, lambda df, bid: write_update_batch(df, out, bid), checkpoint)
    return read_update_log(spark, out, key_names, kpi_schema(key_names))


def stream_kpi_by_region(spark: SparkSession, base_dir: str, out: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The province and city funnel report, maintained as events arrive."""
    out, checkpoint = _paths(spark, "stream_kpi_by_region", out, checkpoint)
    return stream_funnel(spark, table_path(base_dir, BID_EVENTS),
                         [exact_key("provincename"), exact_key("cityname")],
                         ["provincename", "cityname"], out, checkpoint, max_files_per_trigger)


def hour_key():
    d = F.coalesce(F.col("requestdate"), F.lit(""))
    return F.when(F.length(d) >= 13, F.concat(F.substring(d, 1, 13), F.lit(":00"))) \
        .otherwise(F.lit("")).alias("hour")


def stream_kpi_by_hour(spark: SparkSession, base_dir: str, out: str | None = None,
                       checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly funnel measures; late rows update their own hour, however late (no
    watermark: the number of hours stays small)."""
    out, checkpoint = _paths(spark, "stream_kpi_by_hour", out, checkpoint)
    return stream_funnel(spark, table_path(base_dir, BID_EVENTS), [hour_key()], ["hour"],
                         out, checkpoint, max_files_per_trigger)


def stream_user_profiles(spark: SparkSession, base_dir: str, out: str | None = None,
                         checkpoint: str | None = None, history: str | None = None,
                         day: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """User tag profiles kept current as events arrive.

    Each batch also refreshes the stored day profile of the users it changed, under ``day``
    (today by default) in ``history`` (a new one in the work folder by default)."""
    history = history or work_path(spark, "profile-history")
    day = day or datetime.now(timezone.utc).date().isoformat()
    out, checkpoint = _paths(spark, "stream_user_profiles", out, checkpoint)
    inputs = tag_inputs(spark, base_dir, ALL_FAMILIES)
    ev = event_stream(spark, table_path(base_dir, BID_EVENTS), max_files_per_trigger)
    rows = event_tag_rows(with_user_key(ev), inputs, ALL_FAMILIES, presum_cells=False)
    agg = rows.groupBy("user_key", "tag").agg(F.sum("weight").cast("long").alias("weight"))

    def batch(df: DataFrame, bid: int) -> None:
        write_update_batch(df, out, bid)
        changed = read_update_batch(spark, out, bid).select("user_key").distinct()
        current = read_update_log(spark, out, ["user_key", "tag"], PROFILE_SCHEMA)
        store_day_profiles(spark, serialize_profiles(current.join(changed, "user_key", "left_semi")), day, history)

    _run(agg, batch, checkpoint)
    return read_update_log(spark, out, ["user_key", "tag"], PROFILE_SCHEMA)


def label_changes(prev: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``(id, component)`` rows that change when ``edges`` (src, dst) join a graph whose
    current labels are ``prev``: every new ID, and every member of an identity that
    the new links merge into another.

    Only the new edges and the current labels of the IDs they touch form the graph
    that is solved; the old identities it merges are then relabelled in one join,
    so the work and the output grow with the change, not with all IDs."""
    if prev is None:
        return graph.connected_components(edges)
    touched = (edges.select(F.col("src").alias("id"))
               .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    links = prev.join(touched, "id").select(F.col("id").alias("src"), F.col("component").alias("dst"))
    solved = graph.connected_components(edges.unionByName(links))
    mapping = (solved.select(F.col("id").alias("__old"), F.col("component").alias("__new"))
               .where(F.col("__old") != F.col("__new")))
    moved = (spread_join(prev, mapping.withColumnRenamed("__old", "component"), "component")
             .select("id", F.col("__new").alias("component")))
    fresh = solved.join(prev.select("id"), "id", "left_anti")
    return moved.unionByName(fresh)


def stream_identity_components(spark: SparkSession, base_dir: str, out: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Identity labels kept current as events arrive; a label changes when a later
    event links two identities."""
    out, checkpoint = _paths(spark, "stream_identity_components", out, checkpoint)
    checkpoint_root(spark)
    ev = event_stream(spark, table_path(base_dir, BID_EVENTS), max_files_per_trigger) \
        .select(*ID_COLUMNS)

    def batch(df: DataFrame, bid: int) -> None:
        edges = graph.identity_edges(df).checkpoint()
        prev = read_update_log(spark, out, ["id"], LABEL_SCHEMA, before=bid)
        changes = label_changes(prev if bid > 0 else None, edges)
        write_update_batch(changes.select("id", "component"), out, bid)

    _run(ev, batch, checkpoint, mode="append")
    return read_update_log(spark, out, ["id"], LABEL_SCHEMA)
