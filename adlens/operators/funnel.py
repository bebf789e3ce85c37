"""The nine funnel measures: requests, impressions, clicks, bids and spend.

Two rule sets exist. ``core`` is the main one; ``sql`` is looser on request
stages and requires billing for impressions and clicks. Flags count only when
exactly 1 and null numbers read as 0. Money is summed first, then divided by
1000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_MEASURES = [
    "request_num_total", "request_num_valid", "request_num_ad",
    "ad_num_show", "ad_num_click", "bid_num_participate", "bid_num_success",
]
MONEY_MEASURES = ["ad_cost", "ad_payment"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES

FUNNEL_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


def _is(c: str, v: int) -> Column:
    return F.coalesce(F.col(c), F.lit(0)) == F.lit(v)


def conditions(rules: str = "core") -> dict[str, Column]:
    """Boolean column per measure; the money measures map to the rows they sum over."""
    mode = F.coalesce(F.col("requestmode"), F.lit(0))
    node = F.coalesce(F.col("processnode"), F.lit(0))
    effective = _is("iseffective", 1)
    billed = effective & _is("isbilling", 1)
    bid = billed & _is("isbid", 1)
    won = _is("iswin", 1)
    ordered = F.coalesce(F.col("adorderid"), F.lit(0)) != F.lit(0)
    if rules == "core":
        success = bid & won & ordered
        return {
            "request_num_total": (mode == 1) & node.isin(1, 2, 3),
            "request_num_valid": (mode == 1) & node.isin(2, 3),
            "request_num_ad": (mode == 1) & (node == 3),
            "ad_num_show": (mode == 2) & effective,
            "ad_num_click": (mode == 3) & effective,
            "bid_num_participate": bid,
            "bid_num_success": success,
            "ad_cost": success,
            "ad_payment": success,
        }
    if rules == "sql":
        return {
            "request_num_total": (mode == 1) & (node >= 1),
            "request_num_valid": (mode == 1) & (node >= 2),
            "request_num_ad": (mode == 1) & (node == 3),
            "ad_num_show": (mode == 2) & billed,
            "ad_num_click": (mode == 3) & billed,
            "bid_num_participate": bid,
            "bid_num_success": billed & won & ordered,
            "ad_cost": billed & won,
            "ad_payment": billed & won,
        }
    raise ValueError(f"unknown rule set {rules!r}")


_MONEY_SOURCE = {"ad_cost": "winprice", "ad_payment": "adpayment"}


def _money(c: str) -> Column:
    return F.coalesce(F.col(_MONEY_SOURCE[c]), F.lit(0.0))


def funnel_flags(events: DataFrame, rules: str = "core",
                 keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One row per event with its nine measures (0/1 counts, money already divided)."""
    cond = conditions(rules)
    cols = [F.col(k) for k in keep]
    cols += [F.when(cond[m], F.lit(1)).otherwise(F.lit(0)).cast("long").alias(m)
             for m in COUNT_MEASURES]
    cols += [F.when(cond[m], _money(m) / F.lit(1000.0)).otherwise(F.lit(0.0)).alias(m)
             for m in MONEY_MEASURES]
    return events.select(*cols)


def measure_aggregates(rules: str = "core") -> list[Column]:
    """Aggregate expressions for the nine measures, zero for a group with no qualifying row."""
    cond = conditions(rules)
    aggs = [F.count_if(cond[m]).cast("long").alias(m) for m in COUNT_MEASURES]
    aggs += [
        (F.coalesce(F.sum(F.when(cond[m], _money(m))), F.lit(0.0)) / F.lit(1000.0)).alias(m)
        for m in MONEY_MEASURES
    ]
    return aggs


def funnel_report(events: DataFrame, keys: Sequence[Column | str] = (),
                  rules: str = "core") -> DataFrame:
    """The nine measures per key (one row in total when ``keys`` is empty).

    A plain hash aggregate: partial sums are combined on the map side, so a hot
    key costs one row per task in the shuffle."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = events.groupBy(*key_cols) if key_cols else events.groupBy()
    return grouped.agg(*measure_aggregates(rules))


def exact_key(name: str) -> Column:
    """A grouping key taken as stored text, null read as ''."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)
