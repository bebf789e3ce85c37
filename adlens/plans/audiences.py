"""Audience, auction and profile-history reports, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import auctions, audiences, geo, interests
from adlens.operators.apps import with_app_name
from adlens.operators.clicks import click_verdicts
from adlens.plans.identity import identity_components
from adlens.plans.profiles import app_tags
from adlens.schema import ID_COLUMNS
from adlens.session import work_path
from adlens.sinks.history import path_exists, read_history, write_history
from adlens.sinks.tables import replace_table, staged
from adlens.sources.dictionaries import load_app_dict
from adlens.sources.tables import APP_DICT_LINES, BID_EVENTS, DAILY_PROFILES, read_table

RELATED_APPS = 10
SPEND_DIMENSIONS = ["provincename", "ispname", "networkmannername", "client", "devicetype", "adspacetype",
                    "advertisersid", "adplatformproviderid", "appid", "channelid"]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BID_EVENTS)


def advertiser_reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users saw each advertiser's ads once, twice and so on."""
    return audiences.reach_frequency(_events(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return audiences.retention(_events(spark, base_dir))


def current_interests(spark: SparkSession, base_dir: str, as_of: str = "2026-12-01", decay: float = 0.9) -> DataFrame:
    """Each user's stored profiles summed into one, in which older days weigh less."""
    return interests.decayed_interests(read_table(spark, base_dir, DAILY_PROFILES), as_of, decay)


def identity_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored profiles of every day under the merged identities that their users belong to now."""
    return interests.history_by_identity(read_table(spark, base_dir, DAILY_PROFILES), identity_components(spark, base_dir))


def _app_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged(app_tags(spark, base_dir).select("user_key", F.expr("substring(tag, 4)").alias("app_name")), "app-users")


def related_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each app the ten others whose users overlap most with its own."""
    return audiences.related_sets(_app_users(spark, base_dir), "app_name", "user_key", RELATED_APPS).select(
        "app_name", "rank", F.col("related").alias("related_app"), F.col("shared").alias("shared_users"), "overlap")


def app_reach_plan(spark: SparkSession, base_dir: str, apps: int = 20) -> DataFrame:
    """Apps for a campaign, chosen one by one for the most users that the others don't reach yet."""
    return audiences.reach_plan(_app_users(spark, base_dir), "app_name", "user_key", apps)


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clicks that each app's impressions bring an advertiser."""
    named = with_app_name(_events(spark, base_dir), load_app_dict(read_table(spark, base_dir, APP_DICT_LINES)))
    return audiences.click_credit(named, ["advertisersid", "app_name"])


def invalid_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad click, and whether the advertiser should pay for it."""
    return click_verdicts(_events(spark, base_dir))


def audience_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The connected zones where many users are."""
    return geo.audience_hotspots(_events(spark, base_dir))


def shared_device_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder and cloned device IDs, which would merge many devices into one identity."""
    return audiences.shared_ids(_events(spark, base_dir))


def purge_opted_out_profiles(spark: SparkSession, base_dir: str, history: str | None = None) -> DataFrame:
    """The profile history without the users who opted out of tracking, which replaces the stored one.

    Where there is no ``history`` yet, by default in the work folder, it starts as a copy of ``daily_profiles``."""
    history = history or work_path(spark, "profile-history")
    if not path_exists(spark, history):
        write_history(read_table(spark, base_dir, DAILY_PROFILES), history)
    out = audiences.opted_out_ids(_events(spark, base_dir).select(*ID_COLUMNS))
    kept = read_history(spark, history).join(out, "user_key", "left_anti")
    replace_table(spark, kept, history, partition_by="day")
    return read_history(spark, history)


def bid_landscape(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the chance to win a bid grows with its price, per ad slot type."""
    return auctions.bid_landscape(_events(spark, base_dir))


def session_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each ad session got, how fast, and what it cost."""
    return auctions.session_journeys(_events(spark, base_dir))


def request_forecast(spark: SparkSession, base_dir: str, day: str = "2026-12-07") -> DataFrame:
    """Ad requests forecast for each province and hour of a day, beside those that came."""
    return auctions.request_forecast(_events(spark, base_dir), day)


def explain_spend_change(spark: SparkSession, base_dir: str, day: str = "2026-12-07") -> DataFrame:
    """The regions, apps, advertisers and other values that explain how ad spend changed from the day before."""
    return auctions.spend_change(_events(spark, base_dir), day, SPEND_DIMENSIONS)
