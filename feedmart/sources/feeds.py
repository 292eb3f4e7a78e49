"""Feed dialects: every raw layout to a common shape.

Raw layouts:
  plain     id, tag, tag_limit_version + K   (tag_feed)
  scored    id (AES, base64), tag code, score + K   (scored_feed)
  unscored  id, tag + K   (unscored_feed)
  packed    data + K: a 'id|tag#n' line or a JSON envelope   (packed_feed)
  stat      as plain   (stat_feed)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.items import before_first

_ENVELOPE = "struct<data:string,day:string,file_name:string,flag:string,model_type:string,source:string>"


def alias_column(col: Column, aliases: dict) -> Column:
    out = col
    for raw, alias in aliases.items():
        out = F.when(col == raw, F.lit(alias)).otherwise(out)
    return out


def result_source(source: Column) -> Column:
    return alias_column(source, P.RESULT_SOURCE_ALIASES)


def mapping_source(source: Column) -> Column:
    return alias_column(source, P.MAPPING_SOURCE_ALIASES)


def id_type(model_type: Column) -> Column:
    return F.when(F.coalesce(model_type == "idfa", F.lit(False)), F.lit("idfa")).otherwise(F.lit("imei"))


def device_key(raw_id: Column) -> Column:
    """The mapping join key of a raw id."""
    return F.lower(F.trim(raw_id))


def normalize_feedback(tag_feed: DataFrame) -> DataFrame:
    """Plain-layout rows to (id, tag_list, tag_limit_version) + K.

    Proxy sources trim the id and keep the whole tag column; the others keep the
    text before the first '#'.  Only versioned sources keep tag_limit_version.
    """
    proxy = F.col("source").isin(list(P.PROXY_SOURCES))
    return tag_feed.select(
        F.when(proxy, F.lower(F.trim("id"))).otherwise(F.lower("id")).alias("id"),
        F.when(proxy, F.col("tag")).otherwise(before_first(F.col("tag"), "#")).alias("tag_list"),
        F.when(F.col("source").isin(list(P.VERSIONED_SOURCES)), F.col("tag_limit_version"))
         .otherwise(F.lit("")).alias("tag_limit_version"),
        "load_day",
        result_source(F.col("source")).alias("source"),
        "model_type",
        "day",
    )


def packed_fields(packed_feed: DataFrame) -> DataFrame:
    """Raw (id, tag_list, payload) of the line and JSON dialects, before any cleaning.

    hebei_mobile: JSON ``data`` is ``id|tags#plat$duid[#ifid]``.
    sichuan_mobile: JSON ``data`` is ``a|b|tag|id|day``.
    guangdong_mobile: the line is ``id|tag#n``.
    Bad JSON and missing fields give NULL.
    """
    body = F.from_json(F.col("data"), _ENVELOPE, {"mode": "PERMISSIVE"}).getField("data")
    src = F.col("source")
    is_json = src.isin("hebei_mobile", "sichuan_mobile")
    fields = F.split(F.when(is_json, body).otherwise(F.col("data")), "\\|", -1)
    f0, f1, f2, f3 = (F.get(fields, i) for i in range(4))
    line_tag = F.when(F.coalesce(f1.contains("#"), F.lit(False)),
                      F.concat(F.trim(before_first(f1, "#")), F.lit(":"),
                               F.trim(F.substring(f1, F.instr(f1, "#") + 1, 1 << 30))))
    raw_id = (F.when(src == "sichuan_mobile", f3).otherwise(f0))
    tag_list = (F.when(src == "hebei_mobile", before_first(f1, "#"))
                 .when(src == "sichuan_mobile", F.concat(f2, F.lit(":1")))
                 .when(src == "guangdong_mobile", line_tag))
    return packed_feed.select(
        raw_id.alias("raw_id"),
        tag_list.alias("tag_list"),
        F.when(src == "hebei_mobile", f1).alias("payload"),
        F.when(src == "guangdong_mobile", F.trim(f0)).otherwise(raw_id).alias("clean_id"),
        *P.K)


def json_feed_fields(packed_feed: DataFrame) -> DataFrame:
    """Id and tag list of the packed feed, per dialect; id lower-cased."""
    return packed_fields(packed_feed).select(
        F.lower("clean_id").alias("id"), "tag_list", *P.K)


def raw_ids(tables, load_days: list[str] | None = None) -> DataFrame:
    """(raw id + K) of every raw row of the four feed tables, id as delivered.

    The packed feed's id is its dialect's id field before any cleaning.
    """
    def scope(df):
        return df.where(F.col("load_day").isin(load_days)) if load_days else df

    parts = [scope(tables("tag_feed")).select(F.col("id").alias("raw_id"), *P.K),
             scope(tables("scored_feed")).select(F.col("id").alias("raw_id"), *P.K),
             scope(tables("unscored_feed")).select(F.col("id").alias("raw_id"), *P.K),
             packed_fields(scope(tables("packed_feed"))).select("raw_id", *P.K)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
