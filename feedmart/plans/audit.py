"""Retired-tag audit jobs: daily tag counts, status as of a day, violations,
owner digests and check-count updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles as P
from ..operators import audit as A
from ..sinks import read_latest, rewrite_table, upsert_partitions
from ..sources.tables import Tables
from .device_tags import DEFAULT_RUN_TIME, tag_hits
from .tag_hits_sql import DEVICE_TAGS_PLAIN_SQL


def tag_daily_counts(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                     source: str = "unicom", run_time: datetime = DEFAULT_RUN_TIME,
                     results: str | None = None) -> DataFrame:
    """Hits and distinct devices per data day and tag of one source's load day.

    Tag hits that the daily job keeps below ``results`` aren't resolved again.
    """
    hits = tag_hits(Tables(spark, data_dir), source, [load_day], run_time, results=results)
    return A.tag_daily_counts(hits, P.profile(source).audit_skipped)


def tag_status_as_of(spark: SparkSession, data_dir: str, source: str = "unicom", day: str = "20240315") -> DataFrame:
    """Latest retired, still checkable status rows of a source's tags before a day."""
    return A.tag_status_as_of(Tables(spark, data_dir)("tag_status"), source, day)


def retired_tag_audit(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                      source: str = "unicom") -> DataFrame:
    """Retired tags that still arrive, per carrier, data day and owner."""
    counts = tag_daily_counts(spark, data_dir, load_day, source)
    status = tag_status_as_of(spark, data_dir, source, load_day)
    return A.retired_tag_violations(status, counts)


def owner_digest(spark: SparkSession, data_dir: str, load_day: str = "20240315", source: str = "unicom") -> DataFrame:
    """One digest row per owner with violations."""
    return A.owner_digest(retired_tag_audit(spark, data_dir, load_day, source))


def bump_check_counts(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                      source: str = "unicom") -> DataFrame:
    """The status history with one more check on every violating row."""
    history = Tables(spark, data_dir)("tag_status")
    return A.bump_check_counts(history, retired_tag_audit(spark, data_dir, load_day, source))


def run_retired_tag_audit(spark: SparkSession, data_dir: str, out_dir: str, load_day: str = "20240315",
                          source: str = "unicom", results: str | None = None) -> dict:
    """The daily audit with its writes.

    Upserts the day's tag counts (keyed by load_day, carrier_en, data_day,
    tag), writes the status history with bumped check counts as its next
    version, and stores one digest row per owner for notification.  A day
    without counts does nothing.
    """
    counts = tag_daily_counts(spark, data_dir, load_day, source, results=results).cache()
    try:
        if counts.limit(1).count() == 0:
            return {}
        status_root = f"{out_dir}/tag_status"
        history = read_latest(spark, status_root)
        if history is None:
            history = Tables(spark, data_dir)("tag_status")
        violations = A.retired_tag_violations(A.tag_status_as_of(history, source, load_day), counts).cache()
        paths = {
            "tag_counts": upsert_partitions(spark, counts, f"{out_dir}/tag_counts",
                                            ["load_day", "carrier_en", "data_day", "tag"], "load_day"),
            "tag_status": rewrite_table(A.bump_check_counts(history, violations), status_root),
            "digest": rewrite_table(A.owner_digest(violations).withColumn("load_day", F.lit(load_day)),
                                    f"{out_dir}/owner_digest"),
        }
        violations.unpersist()
        return paths
    finally:
        counts.unpersist()


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Latest retired status rows of unicom before 2024-03-15.
TAG_STATUS_AS_OF_SQL = """
WITH s AS (SELECT * FROM tag_status WHERE carrier_en = 'unicom'
           AND CAST(update_time AT TIME ZONE 'UTC' AS DATE) < DATE '2024-03-15'),
r AS (SELECT *, rank() OVER (PARTITION BY carrier_id, carrier_zh, carrier_en, shard, tag ORDER BY update_time DESC) AS rk
      FROM s)
SELECT id, carrier_id, carrier_zh, carrier_en, shard, tag, status, user_email, check_times, effective_day, update_time
FROM r WHERE rk = 1 AND status IN ('0', '2') AND check_times < 10000"""

# unicom's hits of 2024-03-15 per data day and tag, timewindow and NULL models skipped.
TAG_DAILY_COUNTS_SQL = """
SELECT load_day, source AS carrier_en, day AS data_day, tag, count(*) AS id_cnt, count(DISTINCT id) AS id_dst_cnt
FROM (""" + DEVICE_TAGS_PLAIN_SQL + """) h
WHERE model_type IS NOT NULL AND model_type <> 'timewindow'
GROUP BY load_day, source, day, tag"""

# Retired tags of unicom still arriving on 2024-03-15.
RETIRED_TAG_AUDIT_SQL = """
SELECT s.id, s.carrier_en, s.shard, s.tag, s.status,
       CASE WHEN s.user_email IS NULL OR trim(s.user_email) = '' THEN 'default_owner' ELSE s.user_email END AS owner,
       s.effective_day, c.data_day, c.id_cnt, c.id_dst_cnt
FROM (""" + TAG_DAILY_COUNTS_SQL + """) c
JOIN (""" + TAG_STATUS_AS_OF_SQL + """) s
  ON c.tag = s.tag AND CAST(s.effective_day AT TIME ZONE 'UTC' AS DATE) <= strptime(c.data_day, '%Y%m%d')::DATE"""

# One digest row per owner.
OWNER_DIGEST_SQL = """
SELECT owner, count(*) AS n_violations, list_sort(list(carrier_en || '|' || tag || '|' || data_day)) AS items
FROM (""" + RETIRED_TAG_AUDIT_SQL + """) a GROUP BY owner"""

# Status history with one more check on violating rows.
BUMP_CHECK_COUNTS_SQL = """
SELECT h.id, h.carrier_id, h.carrier_zh, h.carrier_en, h.shard, h.tag, h.status, h.user_email,
       CAST(h.check_times + CASE WHEN h.id IN (SELECT id FROM (""" + RETIRED_TAG_AUDIT_SQL + """) a) THEN 1 ELSE 0 END
            AS INTEGER) AS check_times,
       h.effective_day, h.update_time
FROM tag_status h"""
