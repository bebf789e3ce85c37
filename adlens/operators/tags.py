"""Event taggers and tag sums.

Seven tag families turn an identified event into weight-1 tags:

* ``ad_slot``   ``LC`` + slot code (at least two digits) when > 0, ``LN`` + slot name when not blank
* ``app``       ``APP`` + resolved app name unless '' or null
* ``channel``   ``CN`` + channel code when not blank
* ``device``    the device-dictionary tags of OS, network and carrier, with fallbacks
* ``keyword``   ``K`` + each keyword of 3 to 8 UTF-16 units that is not a stop word
* ``area``      ``ZP`` + province and ``ZC`` + city when not blank
* ``business_area``  for located events, each cached area name of the event's geohash
  cell plus the whole cached text once more

All families are computed in one projection that builds an array of tag entries
per event and explodes it once, so the events are scanned once. Device entries
are resolved after the explode by one broadcast lookup; keyword entries are
checked against the stop words by one anti join. While the area cache can be
broadcast, events look up their cell before the explode, and tag rows are shuffled
once, by the final sum. Otherwise a located event adds one *cell* entry; entries are
summed per (user, tag or cell) before cells are expanded through the area cache, so
that join moves one row per user and cell instead of one per event.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, not_empty, or_empty, utf16_length
from adlens.operators.apps import with_app_name
from adlens.operators.geo import with_cell
from adlens.operators.identity import with_user_key
from adlens.operators.lookup import is_small, small_side
from adlens.sources.dictionaries import DEVICE_FALLBACK_KEYS

ALL_FAMILIES = ("ad_slot", "app", "channel", "device", "keyword", "area", "business_area")
NO_GEO_FAMILIES = ("ad_slot", "app", "channel", "device", "keyword", "area")

KEYWORD_MIN_UNITS = 3
KEYWORD_MAX_UNITS = 8


@dataclass
class TagInputs:
    """Dictionaries the taggers read; only those of the chosen families are needed."""

    app_dict: DataFrame | None = None
    device_dict: DataFrame | None = None
    stopwords: DataFrame | None = None
    area_cache: DataFrame | None = None


def device_fallbacks(device_dict: DataFrame) -> dict[str, str]:
    """Tags of the three fallback keys; raises if one is missing. Reads at most three rows."""
    rows = (device_dict.where(F.col("key").isin(*DEVICE_FALLBACK_KEYS))
            .select("key", "tag").collect())
    found = {r["key"]: r["tag"] for r in rows}
    missing = [k for k in DEVICE_FALLBACK_KEYS if k not in found]
    if missing:
        raise ValueError(f"device dictionary lacks fallback keys: {missing}")
    return found


def _entry(tag: Column | None = None, word: Column | None = None, lookup: Column | None = None,
           fallback: Column | None = None, cell: bool = False) -> Column:
    def text(c: Column | None) -> Column:
        return F.lit(None).cast("string") if c is None else c
    return F.struct(text(tag).alias("tag"), text(word).alias("word"), text(lookup).alias("lookup"),
                    text(fallback).alias("fallback"), F.lit(cell).alias("is_cell"))


def _tag(text: Column) -> Column:
    return _entry(tag=text)


def _lookup(key: Column, fallback: str) -> Column:
    """A device tag to be resolved after the explode: the dictionary tag of ``key``,
    else the tag of the ``fallback`` key."""
    return _entry(lookup=key, fallback=F.lit(fallback))


def _area_names(include_joined: bool) -> Column:
    """Each non-blank name of the cached text ``areas`` and, with ``include_joined``, the whole text once more."""
    names = F.filter(F.split(F.col("areas"), ",", -1), lambda x: not_blank(x))
    return F.concat(names, F.array(F.col("areas"))) if include_joined else names


def _resolved(area_cache: DataFrame) -> DataFrame:
    return area_cache.where(F.col("areas") != F.lit("")).select(F.col("geohash").alias("__hit"), "areas")


def _cell_entry() -> list[Column]:
    return [F.when(F.col("__cell").isNotNull(), _entry(tag=F.col("__cell"), cell=True))]


def _ad_slot_tags() -> list[Column]:
    t = F.col("adspacetype")
    return [
        F.when(t > 0, _tag(F.concat(F.when(t < 10, F.lit("LC0")).otherwise(F.lit("LC")),
                                    t.cast("string")))),
        F.when(not_blank(F.col("adspacetypename")),
               _tag(F.concat(F.lit("LN"), F.col("adspacetypename")))),
    ]


def _app_tags() -> list[Column]:
    return [F.when(not_empty(F.col("app_name")), _tag(F.concat(F.lit("APP"), F.col("app_name"))))]


def _channel_tags() -> list[Column]:
    return [F.when(not_blank(F.col("channelid")), _tag(F.concat(F.lit("CN"), F.col("channelid"))))]


def _area_tags() -> list[Column]:
    return [
        F.when(not_blank(F.col("provincename")), _tag(F.concat(F.lit("ZP"), F.col("provincename")))),
        F.when(not_blank(F.col("cityname")), _tag(F.concat(F.lit("ZC"), F.col("cityname")))),
    ]


def _device_tags() -> list[Column]:
    return [_lookup(F.col("client").cast("string"), "4"),
            _lookup(F.col("networkmannername"), "NETWORKOTHER"),
            _lookup(F.col("ispname"), "OPERATOROTHER")]


def keyword_tokens() -> Column:
    """Keywords of usable length, unchanged, repeats kept."""
    words = F.split(or_empty(F.col("keywords")), r"\|", -1)
    return F.filter(words, lambda w: utf16_length(w).between(KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS))


def _keyword_tags() -> Column:
    return F.transform(keyword_tokens(), lambda w: _entry(tag=F.concat(F.lit("K"), w), word=w))


def spread_key(value: Column, *row_cols: str) -> Column:
    """A join key that is ``value`` where set, and otherwise a text built from the row
    that starts with NUL and so matches no dictionary entry.

    Rows that take no part in a lookup then spread over the shuffle instead of all
    hashing to the partition of a null key, should the dictionary be too large to
    broadcast."""
    return F.coalesce(value, F.concat_ws("\u0000", F.lit(""), *[F.col(c) for c in row_cols]))


def resolve_device_tags(rows: DataFrame, device_dict: DataFrame, key: str = "user_key") -> DataFrame:
    """Fill ``tag`` of exploded lookup rows from the device dictionary, with fallbacks.

    One join serves all three lookups (OS, network, carrier); rows that are not
    lookups pass through."""
    fb = device_fallbacks(device_dict)
    d = device_dict.select(F.col("key").alias("__key"), F.col("tag").alias("__hit"))
    fallback = F.create_map(*[x for k, v in fb.items() for x in (F.lit(k), F.lit(v))])
    join_key = F.col("lookup") if is_small(d) else spread_key(F.col("lookup"), key, "tag", "fallback")
    joined = rows.join(small_side(d), join_key == F.col("__key"), "left")
    resolved = F.when(F.col("lookup").isNull() & F.col("fallback").isNull(), F.col("tag")) \
        .otherwise(F.coalesce(F.col("__hit"), fallback[F.col("fallback")]))
    return joined.withColumn("tag", resolved).drop("__key", "__hit")


def _needed_columns(families: Iterable[str]) -> list[str]:
    cols = {"ad_slot": ["adspacetype", "adspacetypename"], "app": ["appid", "appname"],
            "channel": ["channelid"], "device": ["client", "networkmannername", "ispname"],
            "keyword": ["keywords"], "area": ["provincename", "cityname"],
            "business_area": ["long", "lat"]}
    out: list[str] = []
    for f in families:
        out += cols[f]
    return out


def event_tag_entries(events: DataFrame, inputs: TagInputs,
                      families: Iterable[str] = ALL_FAMILIES,
                      key: str = "user_key", include_joined: bool = True) -> DataFrame:
    """One row per emitted tag of each identified event: ``(key, tag, is_cell)``.

    Rows with ``is_cell`` carry a located event's geohash cell in ``tag``; they
    become business-area tags in :func:`expand_cells`. There are none while the area
    cache can be broadcast, as events then look up their areas here."""
    families = list(families)
    unknown = set(families) - set(ALL_FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    ev = events.where(F.col(key).isNotNull()).select(key, *sorted(set(_needed_columns(families))))
    if "app" in families:
        ev = with_app_name(ev, inputs.app_dict)
    if "business_area" in families:
        ev = with_cell(ev, out="__cell", located_only=True)
        cache = _resolved(inputs.area_cache)
        looked_up = is_small(cache)
        if looked_up:
            ev = ev.join(F.broadcast(cache), F.col("__cell") == F.col("__hit"), "left")
    builders = {"ad_slot": _ad_slot_tags, "app": _app_tags, "channel": _channel_tags,
                "device": _device_tags, "area": _area_tags, "business_area": _cell_entry}
    fixed: list[Column] = []
    for f in families:
        if f in builders and not (f == "business_area" and looked_up):
            fixed += builders[f]()
    arrays = [F.array_compact(F.array(*fixed))] if fixed else []
    if "business_area" in families and looked_up:
        arrays.append(F.transform(F.coalesce(_area_names(include_joined), F.array()), _tag))
    if "keyword" in families:
        arrays.append(_keyword_tags())
    tags = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    rows = ev.select(key, F.explode(tags).alias("t")).select(
        key, "t.tag", "t.word", "t.lookup", "t.fallback", "t.is_cell")
    if "device" in families:
        rows = resolve_device_tags(rows, inputs.device_dict, key)
    if "keyword" in families:
        stop = inputs.stopwords.select(F.col("word").alias("__stop"))
        word = F.col("word") if is_small(stop) else spread_key(F.col("word"), key, "tag")
        rows = rows.join(small_side(stop), word == F.col("__stop"), "left_anti")
    return rows.select(key, "tag", "is_cell")


def expand_cells(rows: DataFrame, area_cache: DataFrame, key: str = "user_key",
                 include_joined: bool = True) -> DataFrame:
    """Turn the cell rows of ``(key, tag, is_cell, weight)`` into business-area tags.

    A cell becomes each non-blank comma-separated cached name plus, with
    ``include_joined``, the whole cached text once more (so a single area counts
    twice); absent or '' entries give nothing. Other rows pass through.
    The lookup is one left join on a key that is the cell for cell rows and a
    per-row text that matches no cell otherwise, so no rows pile up on a null key
    if the cache is too large to broadcast."""
    cache = small_side(_resolved(area_cache))
    join_key = spread_key(F.when(F.col("is_cell"), F.col("tag")), key, "tag")
    joined = rows.withColumn("__jk", join_key).join(cache, F.col("__jk") == cache["__hit"], "left")
    tags = F.when(F.col("is_cell"), _area_names(include_joined)).otherwise(F.array("tag"))
    return joined.select(key, F.explode(tags).alias("tag"), "weight")


def event_tag_rows(events: DataFrame, inputs: TagInputs,
                   families: Iterable[str] = ALL_FAMILIES,
                   key: str = "user_key", presum_cells: bool = True,
                   include_joined: bool = True,
                   extra_taggers: Sequence[Callable[[DataFrame], DataFrame]] = ()) -> DataFrame:
    """``(key, tag, weight)`` rows of identified events, ready to be summed.

    If the area cache is too large to broadcast, ``presum_cells`` first sums all entries per (key, tag,
    is_cell), so that the lookup sees one row per user and cell rather than one per event.
    A streaming query, which cannot join after an aggregate, turns it off and
    looks up each event's cell directly.

    ``extra_taggers`` are further tag families: each maps the identified events
    (with ``key``) to ``(key, tag, weight)`` rows, which are added unchanged."""
    families = list(families)
    entries = event_tag_entries(events, inputs, families, key, include_joined)
    if "business_area" not in families or is_small(_resolved(inputs.area_cache)):
        out = entries.select(key, "tag", F.lit(1).cast("long").alias("weight"))
    else:
        if presum_cells:
            rows = entries.groupBy(key, "tag", "is_cell").agg(F.count("*").alias("weight"))
        else:
            rows = entries.withColumn("weight", F.lit(1).cast("long"))
        out = expand_cells(rows, inputs.area_cache, key, include_joined)
    identified = events.where(F.col(key).isNotNull())
    for tagger in extra_taggers:
        out = out.unionByName(tagger(identified).select(key, "tag", F.col("weight").cast("long")))
    return out


def sum_tags(rows: DataFrame, key: str = "user_key") -> DataFrame:
    """One row per (key, tag) with the summed weight; zero weights are kept."""
    return rows.groupBy(key, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def profile_tags(events: DataFrame, inputs: TagInputs,
                 families: Iterable[str] = ALL_FAMILIES) -> DataFrame:
    """``(user_key, tag, weight)`` summed per primary user key over the chosen families."""
    return sum_tags(event_tag_rows(with_user_key(events), inputs, families))


def serialize_profiles(profiles: DataFrame, key: str = "user_key") -> DataFrame:
    """``(key, tags)`` with ``tags`` = ``tag,weight,tag,weight,...`` ordered by tag."""
    pairs = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(","),
                                                              p["weight"].cast("string"))), ",")
    return profiles.groupBy(key).agg(text.alias("tags"))


def keyword_occurrences(events: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``(keyword, occurrences, events)``: every usable token, and the rows holding it.

    Each row's tokens are first counted within the row, so the shuffle carries one
    row per (event, distinct token)."""
    toks = events.select(keyword_tokens().alias("toks"))
    per_row = toks.select(F.explode(F.transform(
        F.array_distinct("toks"),
        lambda t: F.struct(t.alias("keyword"),
                           F.size(F.filter("toks", lambda x: x == t)).alias("n")))).alias("k"))
    stop = small_side(stopwords.select(F.col("word").alias("__stop")))
    usable = per_row.select("k.keyword", "k.n").join(
        stop, F.col("keyword") == stop["__stop"], "left_anti")
    return usable.groupBy("keyword").agg(F.sum("n").cast("long").alias("occurrences"),
                                         F.count("*").alias("events"))
