"""File listings of the landing area: which files are new, settled and complete.

A manifest has one row per file per listing: (path, size, modified, listed_at).
Paths look like ``/landing/<source>/<load-day directory>/<batch>/[day=<day>/]<file>``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import instant


def parent_dir(path: Column) -> Column:
    """The path up to its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    """The last '/'-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def path_source(path: Column) -> Column:
    """The source directory: the segment after '/landing/'."""
    return F.get(F.split(path, "/", -1), 2)


def latest_listing(manifest: DataFrame) -> DataFrame:
    """Each path's row with the greatest listed_at."""
    w = Window.partitionBy("path").orderBy(F.col("listed_at").desc())
    return manifest.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def completed_files(manifest: DataFrame, marker_prefix: str = "success.", data_prefix: str = "txt") -> DataFrame:
    """Non-empty data files (latest listing) in directories that hold a marker."""
    latest = latest_listing(manifest)
    markers = (manifest.where(file_name(F.col("path")).startswith(marker_prefix))
               .select(parent_dir(F.col("path")).alias("_dir")).distinct())
    data = latest.where(file_name(F.col("path")).startswith(data_prefix) & (F.col("size") > 0))
    return (data.join(markers, parent_dir(data["path"]) == markers["_dir"], "left_semi")
            .select("path", "size", "listed_at"))


def stable_files(manifest: DataFrame) -> DataFrame:
    """Paths whose last listing is non-empty and no larger than the first one."""
    first = F.min_by(F.col("size"), F.col("listed_at"))
    last = F.max_by(F.col("size"), F.col("listed_at"))
    agg = manifest.groupBy("path").agg(first.alias("first_size"), last.alias("last_size"),
                                       F.max("listed_at").alias("listed_at"))
    return agg.where((F.col("last_size") > 0) & (F.col("last_size") <= F.col("first_size")))


def new_files(manifest: DataFrame, handed_over: DataFrame) -> DataFrame:
    """Paths not yet handed over, each once with its earliest listing."""
    fresh = manifest.join(handed_over.select("path").distinct(), "path", "left_anti")
    return fresh.groupBy("path").agg(F.min("listed_at").alias("listed_at"))


def handed_over_before(manifest: DataFrame, cutoff: datetime) -> DataFrame:
    """A file ledger standing for everything listed before a cut-off."""
    return manifest.where(F.col("listed_at") < instant(cutoff)).select("path").distinct()


def new_files_since(manifest: DataFrame, cutoff: datetime) -> DataFrame:
    """Paths first listed at or after the cut-off."""
    later = manifest.where(F.col("listed_at") >= instant(cutoff))
    return new_files(later, handed_over_before(manifest, cutoff))
