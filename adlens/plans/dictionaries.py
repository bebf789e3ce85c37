"""Dictionary jobs, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import work_path
from adlens.sinks.history import path_exists
from adlens.sinks.tables import replace_table
from adlens.sources import dictionaries as d
from adlens.sources.tables import (
    APP_DICT_LINES, APP_NAMES, DEVICE_DICT_LINES, STOPWORD_LINES, read_table,
)


def load_app_dict(spark: SparkSession, base_dir: str) -> DataFrame:
    """appid → display name from the app dictionary file, later lines winning."""
    return d.load_app_dict(read_table(spark, base_dir, APP_DICT_LINES))


def load_device_dict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device code → tag; fails if a fallback key is missing."""
    dd = d.load_device_dict(read_table(spark, base_dir, DEVICE_DICT_LINES))
    d.require_keys(dd)
    return dd


def load_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of stop words, each whole line unchanged."""
    return d.load_stopwords(read_table(spark, base_dir, STOPWORD_LINES))


def app_dict_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appids the dictionary file lists more than once, with the winning name."""
    return d.app_dict_conflicts(read_table(spark, base_dir, APP_DICT_LINES))


def publish_app_dict(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The published app name table after merging the parsed dictionary into it.

    ``target`` is the published table, which the merged one replaces. Where there is none
    yet, by default in the work folder, it starts from ``app_names``."""
    target = target or work_path(spark, "app-names")
    current = spark.read.parquet(target) if path_exists(spark, target) else read_table(spark, base_dir, APP_NAMES)
    merged = d.publish_app_dict(current, read_table(spark, base_dir, APP_DICT_LINES))
    return replace_table(spark, merged, target).select("appid", "app_name")
