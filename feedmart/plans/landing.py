"""Landing jobs: delivered text files to the raw feed tables, and hand-kept lists to dimensions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.dates import shift_day
from ..session import checkpoint_root
from ..sinks import overwrite_dynamic, read_partitioned, rewrite_table
from ..sources import landing
from ..sources.tables import LANDED_KEYS, Tables
from .ledger import ledger_with_arrivals

DEFAULT_NOW = datetime(2024, 3, 15, 12, 0, tzinfo=timezone.utc)
HOSTS = "/landing/dimension/hosts"


def load_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows of every delivered line, shaped by the landing rule of its file."""
    t = Tables(spark, data_dir)
    return landing.raw_rows(t("delivered_lines"), t("landing_rules"))


def run_raw_feeds(spark: SparkSession, data_dir: str, out_dir: str, load_day: str = "20240315",
                  lookback_days: int = 7, lines: DataFrame | None = None, now: datetime = DEFAULT_NOW) -> dict:
    """Land the lines of a load day, and of the days before it, and register their partitions in the run ledger.

    ``lines`` come from ``sources.landing.read_lines``, or else from the table of delivered lines.  Each raw layout
    has a table of its own below ``out_dir``, with the columns that the tag jobs read (see ``Tables``), and so have
    the tag dictionaries.  Below its partition (load_day, source, model_type, day) each file has a folder of its
    own, named by a hash of its path: landing a file again replaces its rows and leaves the partition's other files alone.
    """
    t = Tables(spark, data_dir)
    lines, rules = t("delivered_lines") if lines is None else lines, t("landing_rules")
    in_window = F.col("load_day").between(shift_day(load_day, -lookback_days), load_day)
    rows = landing.raw_rows(lines, rules).where(in_window)
    checkpoint_root(spark)
    rows = rows.withColumn("_table", landing.raw_table(F.col("source"), F.col("model_type"))).checkpoint()
    tables, arrived = {}, None
    for layout, name in P.LAYOUT_TABLES.items():
        part = rows.where(F.col("_table") == name).select("path", *P.LANDED_COLUMNS[name], *P.K)
        tables[name] = _land(part, f"{out_dir}/{name}")
        if layout != P.STAT:
            found = read_partitioned(spark, tables[name]).where(in_window).select(*P.K).distinct()
            arrived = found if arrived is None else arrived.unionByName(found)
    dictionary = landing.dictionary_rows(lines, rules).where(in_window)
    tables["tag_dictionary"] = _land(dictionary, f"{out_dir}/tag_dictionary")

    arrived = arrived.cache()
    days = [r[0] for r in arrived.select("load_day").distinct().orderBy("load_day").collect()]
    ledger = None
    for day in days:
        ledger = ledger_with_arrivals(spark, data_dir, out_dir, arrived, [], day, now, "tag_result", ledger)
    if days:
        rewrite_table(ledger, f"{out_dir}/run_ledger")
    arrived.unpersist()
    return {"tables": tables, "load_days": days}


def _land(rows: DataFrame, path: str) -> str:
    rows = rows.withColumn("file", F.md5("path")).drop("path").hint("rebalance", *LANDED_KEYS)
    return overwrite_dynamic(rows, path, LANDED_KEYS)


def load_dimension(spark: SparkSession, data_dir: str, version: str = "20240301.1000") -> DataFrame:
    """Hosts of one version of the hand-kept list, one per non-blank line, repeats included."""
    lines = Tables(spark, data_dir)("delivered_lines").where(F.col("path").startswith(f"{HOSTS}/version={version}/"))
    return lines.select(F.trim("line").alias("host"), F.lit(version).alias("version")).where("host <> ''")


def run_dimension(spark: SparkSession, data_dir: str, out_dir: str, version: str = "20240301.1000",
                  view: str = "current_hosts") -> str:
    """Replace one version of the host dimension and let the view of current hosts show exactly that version."""
    path = f"{out_dir}/hosts/version={version}"
    load_dimension(spark, data_dir, version).select("host").write.mode("overwrite").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT host, '{version}' AS version FROM parquet.`{path}`")
    return path
