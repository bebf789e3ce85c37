"""Ingest jobs over the raw bid-log lines, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sinks.reports import write_parquet
from adlens.sources import ingest
from adlens.sources.tables import BID_LOG_LINES, read_table


def ingest_bid_log(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The typed 85-column event table loaded from the raw lines; with ``out`` it is
    also written there as Snappy Parquet, replacing what was there."""
    events = ingest.ingest_lines(read_table(spark, base_dir, BID_LOG_LINES))
    if out is None:
        return events
    write_parquet(events, out)
    return spark.read.parquet(out)


def bid_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw lines the load drops, with where they came from."""
    return ingest.bid_log_rejects(read_table(spark, base_dir, BID_LOG_LINES))


def bid_log_field_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric column, loaded lines whose field was empty or unparsable."""
    return ingest.bid_log_field_errors(read_table(spark, base_dir, BID_LOG_LINES))
