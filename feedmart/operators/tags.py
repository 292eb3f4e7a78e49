"""Tag lists to tag items, dictionary translation, and resolution to tag hits.

All raw layouts are first brought to one *prepared* shape, still packed:

    key, map_source, id_type, kind, payload, single_times, tag_limit_version + K

``kind`` says how ``payload`` becomes items: ``list`` (a tag list), ``proxy``
(a list with stray '#', truncated counts) or ``single`` (one tag per row, with
``single_times``).  The mapping join runs on these packed rows, one row per raw
row, and items are exploded only after it: the shuffle carries each id once
instead of once per item.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions import crypto
from ..functions.dates import render_time
from ..functions.items import item_fields, pieces, score_count
from ..sources import feeds
from .identity import mapping_snapshots, resolve_keys

TAG_RESULT_COLUMNS = ["id", "tag", "times", "merge_times", "ieid", "ifid", "pid",
                      "tag_limit_version", "ieid15", "plat", "pid_ltm", "province_cn",
                      "carrier", "incr_time", "load_day", "source", "model_type", "day"]

TAG_RESULT_SCHEMA = ("id string, tag string, times int, merge_times int, ieid string, ifid string, "
                     "pid string, tag_limit_version string, ieid15 string, plat string, "
                     "pid_ltm string, province_cn string, carrier string, incr_time string, "
                     "load_day string, source string, model_type string, day string")

PREPARED_COLUMNS = ["key", "map_source", "id_type", "kind", "payload", "single_times",
                    "tag_limit_version"] + P.K


# ---------------------------------------------------------------- explosion

def _items(rows: DataFrame, kind: str, tag_list, keep: list[str]) -> DataFrame:
    fields = item_fields(F.lit(kind), F.col("_piece"), F.lit(None).cast("int"))
    return rows.select("*", F.explode(pieces(F.lit(kind), tag_list)).alias("_piece")).select(
        "id", *[c.alias(n) for n, c in fields.items()], *keep)


def explode_tag_items(normalized: DataFrame) -> DataFrame:
    """One row per tag item of normalised plain rows (proxy-list rows excluded)."""
    rows = normalized.where(F.col("source") != "unicom_proxy")
    return _items(rows, "list", F.col("tag_list"), ["tag_limit_version", *P.K])


def explode_proxy_items(tag_feed: DataFrame) -> DataFrame:
    """One row per item of the unicom_proxy feed."""
    rows = tag_feed.where(F.col("source") == "unicom_proxy").withColumn("id", F.lower(F.trim("id")))
    return _items(rows.withColumnRenamed("tag", "_list"), "proxy", F.col("_list"), list(P.K))


def explode_stat_items(stat_feed: DataFrame) -> DataFrame:
    """Statistics rows to (id, tag, cnt text): duplicates removed first, empty
    lists dropped, ids trimmed but not lower-cased, '#' without meaning."""
    rows = stat_feed.distinct().where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    piece = F.explode(F.split(F.col("tag"), ",", -1)).alias("piece")
    parts = F.split(F.col("piece"), ":", -1)
    return (rows.select(F.trim("id").alias("id"), piece, *P.K)
            .select("id",
                    F.trim(F.regexp_replace(F.get(parts, 0), '"', "")).alias("tag"),
                    F.coalesce(F.get(parts, 1), F.lit("")).alias("cnt"),
                    *P.K))


# ---------------------------------------------------------------- dictionaries

def dictionary_entries(tag_dictionary: DataFrame) -> DataFrame:
    """Daily code dictionary, one row per (load_day, source, model_type, day, code):
    the greatest non-NULL tag, the dictionary's day trimmed."""
    return (tag_dictionary
            .groupBy("load_day", "source", "model_type", F.trim("day").alias("day"), "tag_new")
            .agg(F.max("tag").alias("dict_tag")))


def translate_daily(scored_feed: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Scored rows with their code translated: (id, code, tag, score) + K.

    Codes match exactly (no trimming); unknown codes become ''."""
    entries = dictionary_entries(tag_dictionary).withColumnRenamed("tag_new", "code")
    feed = scored_feed.withColumnRenamed("tag", "code")
    return (feed.join(entries, ["load_day", "source", "model_type", "day", "code"], "left")
            .select("id", "code", F.coalesce("dict_tag", F.lit("")).alias("tag"), "score", *P.K))


def missing_dictionaries(scored_feed: DataFrame, tag_dictionary: DataFrame) -> DataFrame:
    """Scored-feed partitions with no dictionary row for their day."""
    have = tag_dictionary.select("load_day", "source", "model_type", F.trim("day").alias("day")).distinct()
    return scored_feed.select(*P.K).distinct().join(have, P.K, "left_anti")


def translate_static(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per-source lookup of the text before the first ':' of ``tag``, keeping the suffix.

    ``dictionary`` has (source, tag_new, tag).  Blank or unknown codes give NULL.
    """
    entries = (dictionary.groupBy(F.col("source").alias("_dsource"), "tag_new")
               .agg(F.max("tag").alias("_name")))
    code = F.substring_index(F.col("tag"), ":", 1)
    suffix = F.substring(F.col("tag"), F.length(code) + 1, 1 << 30)
    joined = df.withColumn("_code", code).withColumn("_suffix", suffix).join(
        entries, (F.col("source") == F.col("_dsource")) & (F.col("_code") == F.col("tag_new")), "left")
    name = F.when(F.trim(F.col("_name")) != "", F.concat(F.col("_name"), F.col("_suffix")))
    return joined.select(*[df[c] for c in df.columns if c != "tag"], name.alias("tag"),
                         F.col("_code").alias("code"))


def rekey_ids(scored_feed: DataFrame, old_key: str = P.SCORED_FEED_KEY, old_iv: str = P.SCORED_FEED_IV,
              new_key: str = P.MAPPING_KEY, new_iv: str = P.MAPPING_IV) -> DataFrame:
    """Distinct scored-feed ids with their re-encryption under the mapping's key."""
    return (scored_feed.select("id").distinct()
            .select("id", crypto.rekey(F.col("id"), old_key, old_iv, new_key, new_iv).alias("new_id")))


# ---------------------------------------------------------------- prepared rows

def _prepared(df: DataFrame, key, kind, payload, single_times, tlv, source) -> DataFrame:
    return df.select(key.alias("key"),
                     feeds.mapping_source(F.col("source")).alias("map_source"),
                     feeds.id_type(F.col("model_type")).alias("id_type"),
                     kind.alias("kind"), payload.alias("payload"),
                     single_times.cast("int").alias("single_times"),
                     tlv.alias("tag_limit_version"),
                     "load_day", source.alias("source"), "model_type", "day")


def prepare_plain(tag_feed: DataFrame) -> DataFrame:
    """Plain rows, keyed by the raw id and raw source (aliases apply to the mapping
    source and to the result source separately)."""
    tag_list = F.when(F.col("source").isin(list(P.PROXY_SOURCES)), F.col("tag")).otherwise(
        F.substring_index(F.col("tag"), "#", 1))
    kind = F.when(F.col("source") == "unicom_proxy", F.lit("proxy")).otherwise(F.lit("list"))
    tlv = F.when(F.col("source").isin(list(P.VERSIONED_SOURCES)), F.col("tag_limit_version")).otherwise(F.lit(""))
    return _prepared(tag_feed, feeds.device_key(F.col("id")), kind, tag_list, F.lit(None), tlv,
                     feeds.result_source(F.col("source")))


def prepare_scored(scored_feed: DataFrame, tag_dictionary: DataFrame,
                   old_key: str = P.SCORED_FEED_KEY, old_iv: str = P.SCORED_FEED_IV,
                   new_key: str = P.MAPPING_KEY, new_iv: str = P.MAPPING_IV) -> DataFrame:
    translated = translate_daily(scored_feed, tag_dictionary).where(F.col("score").isNotNull())
    key = F.lower(crypto.rekey(F.col("id"), old_key, old_iv, new_key, new_iv))
    return _prepared(translated, key, F.lit("single"), F.col("tag"), score_count(F.col("score")),
                     F.lit(""), F.col("source"))


def prepare_unscored(unscored_feed: DataFrame) -> DataFrame:
    rows = unscored_feed.where(F.col("tag").isNotNull())
    return _prepared(rows, feeds.device_key(F.col("id")), F.lit("single"), F.col("tag"), F.lit(1),
                     F.lit(""), F.col("source"))


def prepare_packed(packed_feed: DataFrame) -> DataFrame:
    rows = feeds.packed_fields(packed_feed).where(F.col("tag_list").isNotNull())
    return _prepared(rows, feeds.device_key(F.col("clean_id")), F.lit("list"), F.col("tag_list"),
                     F.lit(None), F.lit(""), F.col("source"))


# ---------------------------------------------------------------- resolution

def resolve_tag_hits(prepared: DataFrame, id_mapping: DataFrame, run_time: datetime,
                     version: str | None = None, map_sources: list[str] | None = None,
                     snapshot: DataFrame | None = None, join=resolve_keys) -> DataFrame:
    """Prepared rows to tag hits: one row per item and mapping match.

    Unmatched ids vanish, repeated mapping ids multiply rows, nothing is
    de-duplicated.  Model ``idfa`` puts value_md5_14 into ``ifid``, every other
    model into ``ieid``.
    """
    if snapshot is None:
        snapshot = mapping_snapshots(id_mapping, version, map_sources)
    rows = prepared.where(F.col("payload").isNotNull())
    joined = join(rows, snapshot)
    idfa = F.coalesce(F.col("model_type") == "idfa", F.lit(False))
    exploded = joined.select("*", F.explode(pieces(F.col("kind"), F.col("payload"))).alias("piece"))
    item = item_fields(F.col("kind"), F.col("piece"), F.col("single_times"))
    return exploded.where(F.col("piece").isNotNull()).select(
        F.col("key").alias("id"),
        *[c.alias(n) for n, c in item.items()],
        F.when(idfa, F.lit("")).otherwise(F.col("m_value_md5_14")).alias("ieid"),
        F.when(idfa, F.col("m_value_md5_14")).otherwise(F.lit("")).alias("ifid"),
        F.col("m_pid").alias("pid"),
        "tag_limit_version",
        F.col("m_value_md5_15").alias("ieid15"),
        F.col("m_plat").alias("plat"),
        F.col("m_pid_ltm").alias("pid_ltm"),
        F.col("m_province_cn").alias("province_cn"),
        F.col("m_carrier").alias("carrier"),
        F.lit(render_time(run_time)).alias("incr_time"),
        *P.K)
