"""User tag profiles and the audience reports built on them, each a function of (spark, base_dir)."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.identity import all_user_ids as _all_user_ids
from adlens.operators.identity import primary_user_ids as _primary_user_ids
from adlens.operators.estimates import distinct_estimate
from adlens.operators.identity import with_user_key
from adlens.operators.tags import (
    ALL_FAMILIES, NO_GEO_FAMILIES, TagInputs, keyword_occurrences, profile_tags,
    serialize_profiles as _serialize,
)
from adlens.session import work_path
from adlens.sinks.history import path_exists, read_history, store_day_profiles, write_history
from adlens.sinks.tables import staged
from adlens.sources.dictionaries import load_app_dict, load_device_dict, load_stopwords
from adlens.sources.tables import (
    APP_DICT_LINES, APP_NAMES, AREA_CACHE, BID_EVENTS, DAILY_PROFILES, DEVICE_DICT_LINES,
    STOPWORD_LINES, read_table,
)
from adlens.schema import ID_COLUMNS

TOP_TAGS = 5


def tag_inputs(spark: SparkSession, base_dir: str, families: Iterable[str] = ALL_FAMILIES,
               published_app_names: bool = False) -> TagInputs:
    """Load the dictionaries the chosen families read."""
    families = set(families)
    t = TagInputs()
    if "app" in families:
        t.app_dict = (read_table(spark, base_dir, APP_NAMES).select("appid", "app_name")
                      if published_app_names
                      else load_app_dict(read_table(spark, base_dir, APP_DICT_LINES)))
    if "device" in families:
        t.device_dict = load_device_dict(read_table(spark, base_dir, DEVICE_DICT_LINES))
    if "keyword" in families:
        t.stopwords = load_stopwords(read_table(spark, base_dir, STOPWORD_LINES))
    if "business_area" in families:
        t.area_cache = read_table(spark, base_dir, AREA_CACHE)
    return t


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BID_EVENTS)


def family_profile(spark: SparkSession, base_dir: str, families: Iterable[str],
                   published_app_names: bool = False) -> DataFrame:
    families = list(families)
    return profile_tags(_events(spark, base_dir),
                        tag_inputs(spark, base_dir, families, published_app_names), families)


def ad_slot_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad slot code and name tags summed per primary user key."""
    return family_profile(spark, base_dir, ["ad_slot"])


def app_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """App tags, named through the app dictionary file, per primary user key."""
    return family_profile(spark, base_dir, ["app"])


def channel_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel tags per primary user key."""
    return family_profile(spark, base_dir, ["channel"])


def device_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """OS, network and carrier tags through the device dictionary, per primary user key."""
    return family_profile(spark, base_dir, ["device"])


def keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tags without stop words and unusable lengths, per primary user key."""
    return family_profile(spark, base_dir, ["keyword"])


def area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province and city tags per primary user key."""
    return family_profile(spark, base_dir, ["area"])


def business_area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area tags from the geohash area cache, per primary user key."""
    return family_profile(spark, base_dir, ["business_area"])


def build_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven tag families summed per primary user key."""
    return family_profile(spark, base_dir, ALL_FAMILIES)


def recorded(profiles: DataFrame, day: str | None, history: str | None) -> DataFrame:
    """``profiles``, with each one's serialized form stored under ``day`` (today by default) in
    ``history`` (a new one in the work folder by default), replacing that user and day."""
    spark = profiles.sparkSession
    profiles = staged(profiles, "profiles")
    day = day or datetime.now(timezone.utc).date().isoformat()
    store_day_profiles(spark, _serialize(profiles), day, history or work_path(spark, "profile-history"))
    return profiles


def user_profiles(spark: SparkSession, base_dir: str, day: str | None = None,
                  history: str | None = None) -> DataFrame:
    """All seven tag families summed per primary user key, and recorded for the day."""
    return recorded(build_profiles(spark, base_dir), day, history)


def user_profiles_no_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six families without business areas, app names from the published app name table."""
    return family_profile(spark, base_dir, NO_GEO_FAMILIES, published_app_names=True)


def serialize_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user profile as one ``tag,weight,...`` string ordered by tag."""
    return _serialize(build_profiles(spark, base_dir))


def upsert_daily_profiles(spark: SparkSession, base_dir: str, day: str = "2026-12-01",
                          history: str | None = None) -> DataFrame:
    """The profile history after merging the freshly built profiles of ``day``.

    ``history`` is a day-partitioned table, of which only that day's partition is
    rewritten. Where there is none yet, by default in the work folder, it starts as a
    copy of ``daily_profiles``. The whole table is returned as read back."""
    history = history or work_path(spark, "profile-history")
    if not path_exists(spark, history):
        write_history(read_table(spark, base_dir, DAILY_PROFILES), history)
    store_day_profiles(spark, _serialize(build_profiles(spark, base_dir)), day, history)
    return read_history(spark, history)


def latest_user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's stored profile of the largest day."""
    h = read_table(spark, base_dir, DAILY_PROFILES)
    return (h.groupBy("user_key").agg(F.max(F.struct("day", "tags")).alias("p"))
            .select("user_key", F.col("p.day").alias("day"), F.col("p.tags").alias("tags")))


def tag_audience_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users carrying each tag and its total weight."""
    return (build_profiles(spark, base_dir).groupBy("tag")
            .agg(F.count("*").alias("users"), F.sum("weight").cast("long").alias("weight")))


def approx_tag_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per tag with the summed weight.

    Profile rows are already unique per (user, tag), so the user count is a plain
    row count: exact, and as cheap as any sketch."""
    return (build_profiles(spark, base_dir).groupBy("tag")
            .agg(F.count("*").alias("users_est"), F.sum("weight").cast("long").alias("weight")))


def top_tags_per_user(spark: SparkSession, base_dir: str, k: int = TOP_TAGS) -> DataFrame:
    """Each user's ``k`` heaviest tags, ties by tag.

    The rank filter is planned as a group limit, so each task keeps at most ``k``
    rows per user before the shuffle."""
    w = Window.partitionBy("user_key").orderBy(F.col("weight").desc(), F.col("tag").asc())
    return (build_profiles(spark, base_dir)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_key", "rank", "tag", "weight"))


def keyword_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and holding events of each usable keyword over all events."""
    stop = load_stopwords(read_table(spark, base_dir, STOPWORD_LINES))
    return keyword_occurrences(_events(spark, base_dir).select("keywords"), stop)


def approx_top_keywords(spark: SparkSession, base_dir: str, support: float = 0.001) -> DataFrame:
    """Keywords making up at least ``support`` of all usable occurrences.

    Counts are exact: one aggregate of per-token totals (map-side combined); the
    grand total is a single scalar read back before the threshold filter."""
    freq = staged(keyword_frequencies(spark, base_dir).select("keyword", "occurrences"), "keyword-counts")
    total = freq.agg(F.sum("occurrences")).first()[0] or 0
    return (freq.where(F.col("occurrences") >= F.lit(float(total) * support))
            .select("keyword", F.col("occurrences").alias("occurrences_est")))


def primary_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each identified event's primary user key and its ID kind."""
    return _primary_user_ids(_events(spark, base_dir))


def all_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable device IDs of each identified event, in priority order."""
    return _all_user_ids(_events(spark, base_dir))


def approx_users_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users and exact identified events per province and city."""
    ev = with_user_key(_events(spark, base_dir).select("provincename", "cityname", *ID_COLUMNS))
    keyed = ev.select(F.coalesce("provincename", F.lit("")).alias("provincename"),
                      F.coalesce("cityname", F.lit("")).alias("cityname"), "user_key")
    return distinct_estimate(keyed, ["provincename", "cityname"], "user_key",
                             extra_aggs=[F.count("*").alias("events")])


def approx_users_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per resolved app name."""
    from adlens.operators.apps import with_app_name
    ev = with_user_key(with_app_name(
        _events(spark, base_dir).select("appid", "appname", *ID_COLUMNS),
        load_app_dict(read_table(spark, base_dir, APP_DICT_LINES))))
    return distinct_estimate(ev.select("app_name", "user_key"), ["app_name"], "user_key")


def approx_winprice_quantiles(spark: SparkSession, base_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile winning price per carrier over won rows, from
    mergeable quantile sketches (rank error about 1/``accuracy``)."""
    won = (_events(spark, base_dir).where(F.col("iswin") == 1)
           .select(F.coalesce("ispname", F.lit("")).alias("ispname"), "winprice"))
    q = F.percentile_approx("winprice", [0.5, 0.95, 0.99], accuracy)
    return (won.groupBy("ispname").agg(F.count("*").alias("n"), q.alias("q"))
            .select("ispname", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))
