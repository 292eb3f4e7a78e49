"""Audience jobs over the whole history: tag profiles, feed overlap, identity groups and category propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import shift_day
from ..operators import audience as A
from ..operators.identity import mapping_snapshots
from ..operators.identity_groups import identity_groups
from ..operators.taxonomy import stored_taxonomy
from ..session import checkpoint_root, scratch_path
from ..sources.tables import Tables
from .device_tags import all_tag_hits


def device_tag_profiles(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Which tags each device hit, on how many days, how often, and when first and last.

    ``results`` names the folder where the daily tag job keeps its tables, as in all jobs of this module.
    """
    return A.tag_profiles(all_tag_hits(Tables(spark, data_dir), None, translated_only=True, results=results))


def carrier_overlap(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """Devices that two feeds both delivered in a month: data that is paid for twice."""
    return A.source_overlap(all_tag_hits(Tables(spark, data_dir), None, translated_only=True, results=results))


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids of all carriers' latest mappings, grouped by owner."""
    return identity_groups(mapping_snapshots(Tables(spark, data_dir)("id_mapping")))


def category_propensity(spark: SparkSession, data_dir: str, category: str = "汽车", day: str = "20240401",
                        weeks: int = 3, model_path: str | None = None, results: str | None = None) -> DataFrame:
    """How likely each known device hits a category in the week from ``day``, and whether it did.

    The model learns from the ``weeks`` weeks before, with what had been delivered before ``day``, and is stored
    in ``model_path`` (by default a new folder below the checkpoint folder) for ``PipelineModel.load``.  With
    nothing to learn from, every score is 0.5.
    """
    tables = Tables(spark, data_dir)
    hits = all_tag_hits(tables, None, translated_only=True, results=results)
    checkpoint_root(spark)
    activity = A.category_activity(hits, stored_taxonomy(tables("tag_catalog")), category).checkpoint()
    past = None
    for week in range(1, weeks + 1):
        rows = A.propensity_rows(activity, shift_day(day, -7 * week), known_before=day)
        past = rows if past is None else past.unionByName(rows)
    past = past.checkpoint()
    coming = A.propensity_rows(activity, day)
    if past.isEmpty():
        return coming.select("device", "label", F.lit(0.5).alias("score"))
    model = A.fit_propensity(past)
    model.save(model_path or scratch_path(spark, "category-propensity"))
    return A.propensity_scores(coming, model)
