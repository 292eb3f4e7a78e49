"""Hand-over of delivered files to their landing jobs, exactly once each.

Listings of the landing area arrive as a stream.  The stream keeps which files the
landing rules have claimed; listings that repeat, in whatever batch, add nothing.
Claimed files whose dictionary is there, or that need none, are handed over and put in
a ledger.  A ledger entry is written as a whole or not at all, so after a stop the next
run hands over exactly what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sinks import new_version, versions
from ..sources import landing as L
from ..sources.tables import Tables
from .feedback import feed_stream, run_stream

HANDED_OVER = "path string, rule_id bigint, source string, model_type string, load_day string, dictionary string"


def claimed_stream(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Each path and rule that claims it, once, as soon as a listing shows content."""
    return L.claimed_files(listings.where("size > 0"), rules).select(
        "path", "rule_id", "source", "model_type", "load_day", "dictionary").dropDuplicates(["path", "rule_id"])


def handed_over(spark: SparkSession, ledger: str) -> DataFrame:
    """All files in the ledger, with the dictionary that each was handed over with."""
    entries = [f"{ledger}/version={v}" for v in versions(spark, ledger)]
    return spark.read.schema(HANDED_OVER).parquet(*entries) if entries else spark.createDataFrame([], HANDED_OVER)


def dispatch_files(spark: SparkSession, manifest: str, rules: DataFrame, delivered: DataFrame, out_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Take in the new listings below ``manifest`` and return the files that this run hands over.

    ``delivered`` holds the paths with content, among them the dictionaries.  A file that needs one waits below
    ``out_dir`` until it comes.  A file once handed over stays so, even if a later listing shows it empty.
    """
    listings = feed_stream(spark, manifest, spark.read.parquet(manifest).schema, files_per_trigger)
    claims, ledger = f"{out_dir}/claimed", f"{out_dir}/handed_over"
    run_stream(claimed_stream(listings, rules).writeStream.format("parquet").option("path", claims), f"{out_dir}/checkpoint")

    known = spark.read.schema(HANDED_OVER).parquet(claims)
    waiting = known.join(handed_over(spark, ledger), ["path", "rule_id"], "left_anti")
    files = delivered.select("path").distinct().withColumn("first_listed", F.lit(None).cast("timestamp"))
    paired = L.pair_files(waiting, files).withColumn("dictionary", F.col("dictionary_path"))
    ready = waiting.where("dictionary IS NULL").unionByName(paired.select(waiting.columns))
    entry = f"{ledger}/version={new_version()}"
    ready.write.parquet(entry)
    return spark.read.schema(HANDED_OVER).parquet(entry)


def dispatch_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of a data folder's manifest that can be handed over, with the rule that claims it."""
    t = Tables(spark, data_dir)
    out = scratch_path(spark, "dispatch")
    return dispatch_files(spark, t.path("file_manifest"), t("landing_rules"), t("delivered_lines"), out)
