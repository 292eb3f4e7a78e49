"""Statistics job: statistics feeds to (id, tag, count text) rows, ids unresolved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tags import explode_stat_items
from ..sinks import overwrite_dynamic
from ..sources.tables import Tables


def tag_statistics(spark: SparkSession, data_dir: str, load_day: str = "20240315") -> DataFrame:
    """A load day's statistics rows, re-deliveries removed, exploded per tag."""
    rows = Tables(spark, data_dir)("stat_feed").where(F.col("load_day") == load_day)
    return explode_stat_items(rows)


def run_tag_statistics(spark: SparkSession, data_dir: str, table_root: str, load_day: str = "20240315") -> str:
    """Writes the day's statistics, replacing only the day partitions present."""
    return overwrite_dynamic(tag_statistics(spark, data_dir, load_day), table_root,
                             ["load_day", "source", "model_type", "day"])


# A load day's statistics rows, de-duplicated and exploded.
TAG_STATISTICS_SQL = """
WITH r AS (SELECT DISTINCT * FROM stat_feed WHERE load_day = '20240315'),
p AS (SELECT trim(id) AS id, unnest(string_split(tag, ',')) AS piece, load_day, source, model_type, day
      FROM r WHERE tag IS NOT NULL AND tag <> ''),
q AS (SELECT *, string_split(piece, ':') AS parts FROM p)
SELECT id, trim(replace(parts[1], '"', '')) AS tag, coalesce(parts[2], '') AS cnt, load_day, source, model_type, day
FROM q"""
