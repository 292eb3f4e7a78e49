"""Landing-area jobs over the file manifest: matching, settling, de-duplication,
pairing, batching, partition keys, upload activity and the landing plan."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import instant, shift_day, utc_day_text
from ..operators.activity import merge_activity_ranges
from ..sources import landing as L
from ..sources import manifest as M
from ..sources.tables import Tables

DEFAULT_CUTOFF = datetime(2024, 3, 15, 0, 0, tzinfo=timezone.utc)


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)("file_manifest")


def completed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty 'txt' data files in directories that hold a success marker."""
    return M.completed_files(_manifest(spark, data_dir))


def stable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that are non-empty and have not grown since first discovery."""
    return M.stable_files(_manifest(spark, data_dir))


def new_files(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Files first listed at or after the cut-off (earlier ones count as handed over)."""
    return M.new_files_since(_manifest(spark, data_dir), cutoff)


def _landing_area(t: Tables) -> DataFrame:
    """The listings, and delivered files that no listing holds, as listed when they were modified."""
    listed = t("file_manifest")
    texts = t("delivered_lines").groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).alias("size"), F.max("modified").alias("modified"))
    unlisted = texts.join(listed.select("path"), "path", "left_anti").withColumn("listed_at", F.col("modified"))
    return listed.unionByName(unlisted)


def match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files that a landing rule claims, labelled with source, model and load day."""
    t = Tables(spark, data_dir)
    return L.claimed_files(L.listed_files(t("file_manifest")), t("landing_rules")).select(
        "path", "size", "modified", "listed_at", "rule_id", "source", "model_type", "scan_mode", "load_day")


def derive_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data day and version of every listed file that a landing rule claims."""
    t = Tables(spark, data_dir)
    return L.claimed_files(L.listed_files(t("file_manifest")), t("landing_rules")).select(
        "path", "rule_id", "load_day", "source", "model_type", "day", "tag_limit_version")


def pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result files with the dictionary file of the same data day; unpaired ones wait and are left out."""
    t = Tables(spark, data_dir)
    files = L.listed_files(_landing_area(t))
    return L.pair_files(L.claimed_files(files, t("landing_rules")), files).select(
        "source", "model_type", "load_day", "data_day", "path", "dictionary_path")


def file_batches(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Files, or pairs with their dictionary, that became ready at or after the cut-off, in hand-over batches."""
    t = Tables(spark, data_dir)
    ready = L.ready_files(_landing_area(t), t("landing_rules"))
    return L.file_batches(ready.where(F.col("ready_at") >= instant(cutoff)))


def land_feeds(spark: SparkSession, data_dir: str, load_day: str = "20240315", lookback_days: int = 7,
               cutoff: datetime | None = None) -> DataFrame:
    """Files to land for a load day, with a catch-up rescan of the load days before it.

    Files that were ready before the cut-off (default: the start of the first load day rescanned) count as handed
    over.  Each file keeps its own load day.
    """
    t = Tables(spark, data_dir)
    first = shift_day(load_day, -lookback_days)
    since = cutoff or datetime.strptime(first, "%Y%m%d")
    ready = L.ready_files(_landing_area(t), t("landing_rules"))
    return ready.where(F.col("load_day").between(first, load_day) & (F.col("ready_at") >= instant(since))).select(
        "path", "size", "rule_id", "source", "model_type", "load_day", "day", "tag_limit_version", "dictionary_path")


def upload_activity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged upload activity ranges per source and day."""
    m = _manifest(spark, data_dir)
    events = m.select(M.path_source(F.col("path")).alias("source"), utc_day_text(F.col("modified")).alias("day"),
                      F.unix_seconds(F.col("modified")).alias("t"))
    return merge_activity_ranges(events, ["source", "day"], "t")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Finished data files of the marker scan mode.
COMPLETED_FILES_SQL = """
WITH latest AS (SELECT path, arg_max(size, listed_at) AS size, max(listed_at) AS listed_at FROM file_manifest GROUP BY path),
markers AS (SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir FROM file_manifest
            WHERE starts_with(regexp_extract(path, '[^/]*$', 0), 'success.'))
SELECT path, size, listed_at FROM latest
WHERE starts_with(regexp_extract(path, '[^/]*$', 0), 'txt') AND size > 0
  AND regexp_extract(path, '^(.*)/[^/]*$', 1) IN (SELECT dir FROM markers)"""

# Settled files.
STABLE_FILES_SQL = """
SELECT * FROM (
  SELECT path, arg_min(size, listed_at) AS first_size, arg_max(size, listed_at) AS last_size, max(listed_at) AS listed_at
  FROM file_manifest GROUP BY path)
WHERE last_size > 0 AND last_size <= first_size"""

# Files first listed at or after 2024-03-15 00:00 UTC.
NEW_FILES_SQL = """
SELECT path, min(listed_at) AS listed_at FROM file_manifest
WHERE listed_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00'
  AND path NOT IN (SELECT path FROM file_manifest WHERE listed_at < TIMESTAMPTZ '2024-03-15 00:00:00+00')
GROUP BY path"""

# Merged upload activity per source and UTC day.
UPLOAD_ACTIVITY_RANGES_SQL = """
WITH e AS (SELECT DISTINCT split_part(path, '/', 3) AS source,
                  strftime(modified AT TIME ZONE 'UTC', '%Y%m%d') AS day, epoch(modified)::BIGINT AS t
           FROM file_manifest),
f AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - 300 > lag(t) OVER w THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY source, day ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY source, day ORDER BY t ROWS UNBOUNDED PRECEDING) AS rid FROM f),
r AS (SELECT source, day, rid, min(t) - 300 AS lo, max(t) AS hi FROM g GROUP BY source, day, rid)
SELECT source, day, string_agg(lo || ',' || hi, '|' ORDER BY lo) AS ranges, CAST(count(*) AS INTEGER) AS n_ranges
FROM r GROUP BY source, day"""
