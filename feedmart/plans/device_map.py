"""Device payload jobs: platform, decoded device id, brand, model, OS and
advertising id of resolved devices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.devices import decode_device_id, device_info
from ..operators import identity as I
from ..operators import ledger as L
from ..operators.joins import null_safe_join
from ..sinks import overwrite_partitions, rewrite_table
from ..sources import feeds
from ..sources.tables import Tables
from .device_tags import DEFAULT_RUN_TIME
from .ledger import ledger_with_arrivals

DEVICE_MAP_SOURCES = ("unicom", "henan_mobile", "hebei_mobile")


def _non_empty(c):
    return F.coalesce(c != "", F.lit(False))


def device_payloads(rows: DataFrame, source: str) -> DataFrame:
    """(raw id, payload fields) + K of payloads worth keeping.

    ``rows`` has ``raw_id``, ``payload`` and K.  unicom payloads carry a
    device-info segment and the advertising id after it; the others carry the
    advertising id right after ``plat$duid``.
    """
    four = source == "unicom"
    seg = F.split(F.col("payload"), "#", -1)
    seg1, seg2, seg3 = F.get(seg, 1), F.get(seg, 2), F.get(seg, 3)
    pd = F.split(seg1, "\\$", -1)
    plat, duid = F.get(pd, 0), F.get(pd, 1)
    keep = F.coalesce(F.col("payload").contains("#"), F.lit(False)) & (
        F.coalesce(plat != "0", F.lit(False)) | _non_empty(seg2) | (_non_empty(seg3) if four else F.lit(False)))
    if four:
        info = device_info(seg2)
        brand, market, os_type = info["brand"], info["market_name"], info["os_type"]
        ifid = F.coalesce(seg3, F.lit(""))
    else:
        brand = market = os_type = F.lit("")
        ifid = F.coalesce(seg2, F.lit(""))
    if source in P.ENCODED_DEVICE_SOURCES:
        duid, ifid = decode_device_id(duid), decode_device_id(ifid)
    return rows.where(keep).select("raw_id", plat.alias("plat"), duid.alias("duid"), brand.alias("brand"),
                                   market.alias("market_name"), os_type.alias("os_type"), ifid.alias("ifid"), *P.K)


def device_map(spark: SparkSession, data_dir: str, load_day: str = "20240315", source: str = "unicom") -> DataFrame:
    """Device payloads of one source's load day joined to its latest imei snapshot."""
    if source not in DEVICE_MAP_SOURCES:
        raise ValueError(f"{source!r} delivers no device payloads")
    t = Tables(spark, data_dir)
    if P.profile(source).layout == P.PLAIN:
        raw = t("tag_feed").where((F.col("load_day") == load_day) & (F.col("source") == source))
        rows = raw.select(F.col("id").alias("raw_id"), F.col("tag").alias("payload"), *P.K)
    else:
        raw = t("packed_feed").where((F.col("load_day") == load_day) & (F.col("source") == source))
        rows = feeds.packed_fields(raw).select("raw_id", "payload", *P.K)
    payloads = device_payloads(rows, source).select(
        F.lower("raw_id").alias("key"), F.lit(source).alias("map_source"), F.lit("imei").alias("id_type"),
        "plat", "duid", "brand", "market_name", "os_type", "ifid", *P.K)
    snapshot = I.latest_mapping_snapshot(t("id_mapping"), "imei", source)
    joined = I.resolve_keys(payloads, snapshot)
    return joined.select(F.col("m_value_md5_14").alias("ieid"), F.col("m_pid").alias("pid"),
                         F.col("m_id_type").alias("id_type"), "plat", "duid", "brand", "market_name", "os_type",
                         "ifid", *P.K)


def run_device_map(spark: SparkSession, data_dir: str, out_dir: str, source: str, load_day: str, force: bool = False,
                   run_time: datetime = DEFAULT_RUN_TIME, feedback_type: str = "device_map") -> dict:
    """The daily device payload job of one source with its writes.

    Overwrites the output partition of every raw partition not yet calculated (all with ``force``), also with no rows,
    and records calculation and success in the run ledger.
    """
    raw = Tables(spark, data_dir)(P.profile(source).table).where(
        (F.col("load_day") == load_day) & (F.col("source") == source)).select(*P.K).distinct()
    ledger = ledger_with_arrivals(spark, data_dir, out_dir, raw, [source], load_day, run_time, feedback_type)
    pending = L.pending_partitions(raw, ledger, feedback_type, force).cache()
    partitions = [r.asDict() for r in pending.collect()]
    if partitions:
        rows = null_safe_join(device_map(spark, data_dir, load_day, source), F.broadcast(pending), list(P.K), "left_semi")
        overwrite_partitions(rows, f"{out_dir}/device_map", P.K, partitions)
        rewrite_table(L.record_outcomes(ledger, pending, pending, pending, feedback_type, run_time), f"{out_dir}/run_ledger")
    pending.unpersist()
    return {"partitions": len(partitions)}


# unicom's device payloads of 2024-03-15 joined to its latest imei snapshot.
DEVICE_MAP_SQL = """
WITH p AS (
  SELECT id, tag AS payload, string_split(tag, '#') AS seg, load_day, source, model_type, day
  FROM tag_feed WHERE load_day = '20240315' AND source = 'unicom'),
q AS (SELECT *, string_split(seg[2], '$') AS pd FROM p),
k AS (SELECT * FROM q WHERE contains(payload, '#')
        AND (coalesce(pd[1] <> '0', FALSE) OR coalesce(seg[3] <> '', FALSE) OR coalesce(seg[4] <> '', FALSE))),
i AS (SELECT *, string_split(regexp_replace(seg[3], ',+$', ''), ',') AS info FROM k),
d AS (SELECT *, len(info) = 3 AND seg[3] IS NOT NULL AND regexp_replace(seg[3], ',+$', '') <> '' AS ok FROM i),
snap AS (SELECT * FROM id_mapping WHERE id_type = 'imei' AND source = 'unicom'
         AND version = (SELECT max(version) FROM id_mapping WHERE id_type = 'imei' AND source = 'unicom'))
SELECT m.value_md5_14 AS ieid, m.pid, m.id_type, d.pd[1] AS plat,
       coalesce(translate(d.pd[2], 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          '0123456789:;<=>?@ABCDEFGHIabcdefghijklmnopqrstuvwxyz'), '') AS duid,
       CASE WHEN ok AND strpos(info[1], '$') > 0 THEN substr(info[1], strpos(info[1], '$') + 1) ELSE '' END AS brand,
       CASE WHEN ok AND strpos(info[2], '$') > 0 THEN substr(info[2], strpos(info[2], '$') + 1) ELSE '' END AS market_name,
       CASE WHEN ok AND strpos(info[3], '$') > 0 THEN substr(info[3], strpos(info[3], '$') + 1) ELSE '' END AS os_type,
       coalesce(translate(coalesce(d.seg[4], ''), 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          '0123456789:;<=>?@ABCDEFGHIabcdefghijklmnopqrstuvwxyz'), '') AS ifid,
       d.load_day, d.source, d.model_type, d.day
FROM d JOIN snap m ON m.id = lower(d.id)"""
