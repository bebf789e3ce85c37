"""Funnel and count reports over the bid log, each a function of (spark, base_dir).

Every report is one pruned scan and one hash aggregate; dictionary lookups are
broadcast when the planner's size estimate allows. Jobs with a sink write into
``out`` (a fresh folder under the shared work folder by default) and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.apps import with_app_name
from adlens.operators.funnel import (
    FUNNEL_INPUT_COLUMNS, exact_key, funnel_flags, funnel_report,
)
from adlens.operators.identity import with_user_key
from adlens.schema import ID_COLUMNS
from adlens.session import work_path
from adlens.sinks.reports import (
    kpi_schema, one_line, read_partitioned_json, write_jdbc, write_kpi_text,
    write_partitioned_json, write_text,
)
from adlens.sinks.tables import staged
from adlens.sources.dictionaries import load_app_dict
from adlens.sources.tables import APP_DICT_LINES, BID_EVENTS, read_table

# Main-rule labels for coded columns.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}
OS_LABELS = {1: "android", 2: "ios"}
OTHER_LABEL = "其他"
# Apps reported by kpi_by_app.
ALLOWED_APPS = ("爱奇艺", "腾讯新闻", "PPTV")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BID_EVENTS)


def code_label(column: str, labels: dict[int, str], other: str = OTHER_LABEL):
    expr = None
    for code, label in labels.items():
        cond = F.col(column) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine measures over the whole table, one row."""
    return funnel_report(_events(spark, base_dir).select(*FUNNEL_INPUT_COLUMNS))


def funnel_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-event measures before grouping."""
    return funnel_flags(_events(spark, base_dir))


def kpi_by_region_report(events: DataFrame, rules: str = "core") -> DataFrame:
    return funnel_report(events, [exact_key("provincename"), exact_key("cityname")], rules)


def kpi_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-rule measures per province and city."""
    return kpi_by_region_report(_events(spark, base_dir))


def kpi_by_region_sql(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Looser-rule measures per province and city, written as JSON lines in one folder
    per province and city (replacing ``out``) and returned as read back."""
    keys = ["provincename", "cityname"]
    report = kpi_by_region_report(_events(spark, base_dir), rules="sql")
    path = out or work_path(spark, "kpi_by_region_sql")
    write_partitioned_json(report, keys, path)
    return read_partitioned_json(spark, path, kpi_schema(keys), keys)


def _text_report(spark: SparkSession, report: DataFrame, key: str, name: str,
                 out: str | None) -> DataFrame:
    """``report``, also written as text lines. What is returned comes from a typed copy, as a text
    line cannot hold every key as it is."""
    report = staged(report, name)
    write_kpi_text(report, key, out or work_path(spark, name))
    return report


def kpi_by_carrier_report(events: DataFrame) -> DataFrame:
    return funnel_report(events, [exact_key("ispname")])


def kpi_by_carrier(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Measures per carrier, written as ``key,v1..v9`` text lines."""
    return _text_report(spark, kpi_by_carrier_report(_events(spark, base_dir)),
                        "ispname", "kpi_by_carrier", out)


def kpi_by_network_report(events: DataFrame) -> DataFrame:
    return funnel_report(events, [exact_key("networkmannername")])


def kpi_by_network(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Measures per network type, written as text lines."""
    return _text_report(spark, kpi_by_network_report(_events(spark, base_dir)),
                        "networkmannername", "kpi_by_network", out)


def kpi_by_device_type_report(events: DataFrame) -> DataFrame:
    return funnel_report(events, [code_label("devicetype", DEVICE_TYPE_LABELS).alias("device_type")])


def kpi_by_device_type(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Measures per device type label, written as text lines."""
    return _text_report(spark, kpi_by_device_type_report(_events(spark, base_dir)),
                        "device_type", "kpi_by_device_type", out)


def kpi_by_os_report(events: DataFrame, labels: dict[int, str] = OS_LABELS) -> DataFrame:
    return funnel_report(events, [code_label("client", labels).alias("os")])


def kpi_by_os(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Measures per operating system label, written as text lines."""
    return _text_report(spark, kpi_by_os_report(_events(spark, base_dir)),
                        "os", "kpi_by_os", out)


def _events_with_app(spark: SparkSession, base_dir: str) -> DataFrame:
    app_dict = load_app_dict(read_table(spark, base_dir, APP_DICT_LINES))
    return with_app_name(_events(spark, base_dir), app_dict)


def kpi_by_app_report(events_with_app: DataFrame, allow=ALLOWED_APPS) -> DataFrame:
    ev = events_with_app if allow is None else events_with_app.where(F.col("app_name").isin(*allow))
    return funnel_report(ev, ["app_name"])


def kpi_by_app(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Measures for the allow-listed apps by resolved name, written as text lines."""
    return _text_report(spark, kpi_by_app_report(_events_with_app(spark, base_dir)),
                        "app_name", "kpi_by_app", out)


def kpi_by_app_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures for every resolved app name."""
    return kpi_by_app_report(_events_with_app(spark, base_dir), allow=None)


def kpi_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures per channel code."""
    return funnel_report(_events(spark, base_dir), [exact_key("channelid")])


def kpi_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures per request day (the first ten characters of ``requestdate``)."""
    day = F.substring(F.coalesce(F.col("requestdate"), F.lit("")), 1, 10).alias("day")
    return funnel_report(_events(spark, base_dir), [day])


def region_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(exact_key("provincename"), exact_key("cityname"))
            .agg(F.count("*").alias("ct"))
            .select("ct", "provincename", "cityname"))


def region_event_counts(spark: SparkSession, base_dir: str, jdbc_url: str | None = None,
                        table: str = "region_event_counts",
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Events per province and city ordered by province then city. With ``jdbc_url``
    the target database table is replaced by the report."""
    report = region_counts(_events(spark, base_dir)).orderBy("provincename", "cityname")
    if jdbc_url is not None:
        write_jdbc(report, jdbc_url, table, properties, mode="overwrite")
    return report


def region_count_lines(events: DataFrame) -> DataFrame:
    counts = region_counts(events)
    line = F.concat(F.lit("("), F.col("ct").cast("string"), F.lit(",("),
                    F.col("provincename"), F.lit(","), F.col("cityname"), F.lit("))"))
    return counts.select(line.alias("line"))


def region_event_counts_text(spark: SparkSession, base_dir: str,
                             out: str | None = None) -> DataFrame:
    """``(count,(province,city))`` lines, also written as text (failing if ``out`` exists). Line
    breaks within a name are escaped in the file only."""
    lines = staged(region_count_lines(_events(spark, base_dir)), "region_event_counts")
    write_text(lines.select(one_line(F.col("line")).alias("value")), out or work_path(spark, "region_event_counts_text"))
    return lines


def top_apps_by_spend(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` resolved app names with the highest ad cost, ties by name.

    A top-k of the aggregated names: the window sorts only the (small) per-name
    totals, which a global ``orderBy().limit`` turns into a bounded per-task heap."""
    spend = funnel_report(_events_with_app(spark, base_dir), ["app_name"]).select("app_name", "ad_cost")
    top = spend.orderBy(F.col("ad_cost").desc(), F.col("app_name").asc()).limit(k)
    w = Window.orderBy(F.col("ad_cost").desc(), F.col("app_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "app_name", "ad_cost")


def region_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct identified users and identified events per province and city."""
    ev = with_user_key(_events(spark, base_dir).select(
        "provincename", "cityname", *ID_COLUMNS))
    return (ev.groupBy(exact_key("provincename"), exact_key("cityname"))
            .agg(F.count_distinct("user_key").alias("users"), F.count("*").alias("events")))


def app_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct identified users per resolved app name."""
    ev = with_user_key(_events_with_app(spark, base_dir))
    return ev.groupBy("app_name").agg(F.count_distinct("user_key").alias("users"))

