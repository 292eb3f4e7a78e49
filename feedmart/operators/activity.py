"""Activity ranges: instants to merged ``[t - look-back, t]`` intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_SECONDS = 300


def merge_activity_ranges(events: DataFrame, keys: list[str], seconds: str,
                          lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Per group: merged intervals rendered 'lo,hi|lo,hi' ascending, and their number.

    Every instant t (epoch seconds) stands for [t - lookback, t]; intervals that
    overlap or touch merge.  All intervals have the same length, so after
    sorting, a new range starts exactly where an instant is more than
    ``lookback`` seconds after the previous one.  Repeated instants are removed
    first; NULL instants are skipped, and a group with only NULLs gives ''.
    """
    pts = events.select(*keys, F.col(seconds).cast("bigint").alias("_t"))
    groups = pts.select(*keys).distinct()
    pts = pts.where(F.col("_t").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("_t")
    starts = F.when(F.lag("_t").over(w).isNull() | (F.col("_t") - lookback > F.lag("_t").over(w)), 1).otherwise(0)
    flagged = pts.withColumn("_start", starts)
    ranged = flagged.withColumn("_rid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = ranged.groupBy(*keys, "_rid").agg((F.min("_t") - lookback).alias("lo"), F.max("_t").alias("hi"))
    text = ranges.groupBy(*keys).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("lo", "hi"))),
                                 lambda r: F.concat_ws(",", r["lo"].cast("string"), r["hi"].cast("string"))),
                     "|").alias("ranges"),
        F.count(F.lit(1)).cast("int").alias("n_ranges"))
    return (groups.join(text, keys, "left")
            .select(*keys, F.coalesce("ranges", F.lit("")).alias("ranges"),
                    F.coalesce("n_ranges", F.lit(0)).alias("n_ranges")))
