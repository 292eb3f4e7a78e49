"""Taxonomy jobs: merged catalogs and the daily refresh of the stored taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import taxonomy as X
from ..sinks import read_latest, rewrite_table
from ..sources.tables import Tables


def merged_taxonomy(spark: SparkSession, data_dir: str, version_prefix: str | None = None) -> DataFrame:
    """The primary and secondary catalogs, normalised and merged."""
    return X.merge_taxonomies(Tables(spark, data_dir)("tag_catalog"), version_prefix)


def refresh_taxonomy(spark: SparkSession, data_dir: str, day: str = "20240301") -> DataFrame:
    """The stored taxonomy plus the day's normalised catalog versions."""
    catalog = Tables(spark, data_dir)("tag_catalog")
    return X.accumulate_taxonomy(X.stored_taxonomy(catalog), catalog, day)


def run_refresh_taxonomy(spark: SparkSession, data_dir: str, table_root: str, day: str = "20240301") -> str:
    """Daily update of a stored taxonomy table kept under ``table_root``.

    The current version is read (or, for a new table, the catalog's stored
    rows), the day's catalogs are added and the result becomes the next
    version, written with files merged towards 256 MB.
    """
    catalog = Tables(spark, data_dir)("tag_catalog")
    current = read_latest(spark, table_root)
    if current is None:
        current = X.stored_taxonomy(catalog)
    return rewrite_table(X.accumulate_taxonomy(current, catalog, day), table_root)
