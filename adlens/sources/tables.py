"""Reading the project's tables from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BID_EVENTS = "bid_events"
BID_LOG_LINES = "bid_log_lines"
APP_DICT_LINES = "app_dict_lines"
DEVICE_DICT_LINES = "device_dict_lines"
STOPWORD_LINES = "stopword_lines"
APP_NAMES = "app_names"
GEO_RESPONSES = "geo_responses"
AREA_CACHE = "area_cache"
DAILY_PROFILES = "daily_profiles"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``base_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_ad_events(spark: SparkSession, path: str, view: str | None = "ad") -> DataFrame:
    """The Parquet event table at ``path``, also exposed as the SQL view ``view``."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
