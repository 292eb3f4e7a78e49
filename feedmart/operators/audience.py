"""Audiences: devices, their tag profiles, how far feeds overlap, and who will hit a category next."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import shift_day

# What is known of a device before a day; all are counts or days, taken as log(1 + x).
SIGNALS = ["hits", "active_days", "days_since_hit", "category_hits", "category_days", "recent_category_hits",
           "days_since_category_hit"]
NEVER = 400  # days since something that never happened


def device_hits(hits: DataFrame) -> DataFrame:
    """Tag hits with their ``device``: ifid for model idfa, ieid for all others.  Hits without device or tag go."""
    device = F.when(F.col("model_type") == "idfa", F.col("ifid")).otherwise(F.col("ieid"))
    return hits.withColumn("device", device).where("device <> '' AND tag <> ''")


def tag_profiles(hits: DataFrame) -> DataFrame:
    """Per device and tag: active days, visits, first and last day.

    Within a partition (source, model, data day) only the greatest count of a tag is taken, so rows delivered
    again, on whatever load day, change nothing.
    """
    once = device_hits(hits).groupBy("device", "tag", "day", "source", "model_type").agg(
        F.max(F.coalesce("times", F.lit(0))).cast("bigint").alias("visits"))
    daily = once.groupBy("device", "tag", "day").agg(F.sum("visits").alias("visits"))
    return daily.groupBy("device", "tag").agg(
        F.count(F.lit(1)).alias("active_days"), F.sum("visits").alias("visits"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def source_overlap(hits: DataFrame) -> DataFrame:
    """Per month and pair of sources: the devices of each, and those that both delivered.

    Devices are first counted by the set of sources that delivered them.  There are few such sets, so no device
    meets another one, and pairs are only made of sets.
    """
    found = device_hits(hits).select(F.substring("load_day", 1, 6).alias("month"), "source", "device").distinct()
    sets = found.groupBy("month", "device").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    sets = sets.groupBy("month", "sources").agg(F.count(F.lit(1)).alias("n"))
    one = sets.select("month", "sources", "n", F.explode("sources").alias("source_a"))
    pairs = one.select("month", "source_a", "n", F.explode("sources").alias("source_b")).groupBy(
        "month", "source_a", "source_b").agg(F.sum("n").alias("shared_devices"))
    # A source paired with itself has all its devices.
    total = pairs.where("source_a = source_b").select("month", F.col("source_a").alias("source"), F.col("shared_devices").alias("n"))
    return (pairs.where("source_a < source_b")
            .join(total.select("month", F.col("source").alias("source_a"), F.col("n").alias("devices_a")), ["month", "source_a"])
            .join(total.select("month", F.col("source").alias("source_b"), F.col("n").alias("devices_b")), ["month", "source_b"])
            .select("month", "source_a", "source_b", "devices_a", "devices_b", "shared_devices"))


def category_activity(hits: DataFrame, taxonomy: DataFrame, category: str) -> DataFrame:
    """Per device, load day and data day: all hits, and those on tags of the category."""
    tags = taxonomy.where(F.col("cate_l1") == category).select("tag").distinct().withColumn("inside", F.lit(1))
    return device_hits(hits).select("device", "tag", "load_day", "day").join(tags, "tag", "left").groupBy(
        "device", "load_day", "day").agg(F.count(F.lit(1)).alias("hits"), F.count("inside").alias("category_hits"))


def propensity_rows(activity: DataFrame, day: str, known_before: str | None = None) -> DataFrame:
    """Per device delivered before ``day``: its signals, and whether it hits the category in the seven days from ``day``.

    With ``known_before``, only hits that were delivered before that day count for the label.
    """
    def since(last):
        return F.coalesce(F.greatest(F.datediff(F.to_date(F.lit(day), "yyyyMMdd"), F.to_date(last, "yyyyMMdd")), F.lit(0)), F.lit(NEVER))

    before = F.col("load_day") < day
    inside = before & (F.col("category_hits") > 0)
    coming = F.col("day").between(day, shift_day(day, 6)) & (F.col("category_hits") > 0)
    if known_before:
        coming = coming & (F.col("load_day") < known_before)
    signals = {
        "hits": F.sum(F.when(before, F.col("hits"))),
        "active_days": F.size(F.collect_set(F.when(before, F.col("day")))),
        "days_since_hit": since(F.max(F.when(before, F.col("day")))),
        "category_hits": F.sum(F.when(before, F.col("category_hits"))),
        "category_days": F.size(F.collect_set(F.when(inside, F.col("day")))),
        "recent_category_hits": F.coalesce(
            F.sum(F.when(inside & (F.col("day") >= shift_day(day, -14)), F.col("category_hits"))), F.lit(0)),
        "days_since_category_hit": since(F.max(F.when(inside, F.col("day")))),
    }
    rows = activity.groupBy("device").agg(
        F.max(before.cast("int")).alias("_known"), F.max(coming.cast("int")).alias("label"),
        *[F.log1p(signals[name]).alias(name) for name in SIGNALS])
    return rows.where("_known = 1").drop("_known")


def fit_propensity(rows: DataFrame) -> PipelineModel:
    """A logistic regression on ``propensity_rows`` of past weeks."""
    return Pipeline(stages=[VectorAssembler(inputCols=SIGNALS, outputCol="signals"),
                            LogisticRegression(featuresCol="signals", regParam=0.001)]).fit(rows)


def propensity_scores(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """(device, label, score): the predicted probability that the device hits the category."""
    return model.transform(rows).select("device", "label", vector_to_array("probability")[1].alias("score"))
